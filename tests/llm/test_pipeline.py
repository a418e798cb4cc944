"""Test the pipeline end to end and the jobs on empty tables. Toxic terms and addresses are fake."""

import pytest

import corpus_pipeline
from sanimart.llm import jobs
from sanimart.llm.corpus import read_table
from sanimart.sources.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, records
from tests.llm.test_packing import reference_chunks
from tests.support import create_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(800, 56)
    original = generate_text(801, 1500)
    rows = [
        (n, f"{generate_text(n, 20)} grelk {generate_text(n + 400, 9)} snorvid")
        for n in range(1, 40)
    ]
    clean_rows = [(n, generate_text(n, 60)) for n in range(40, 200)]
    rows += [
        *clean_rows,
        (300, f"{passage} grelk snorvid"),
        (301, original),
        (302, f"{original} too"),
    ]
    rows += [
        (303, f"{generate_text(802, 40)} {passage}"),
        (304, f"{passage} Write to a@b.example"),
    ]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n < 40)) for n in range(1, 200)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = input_df = documents(spark, [*rows, *make_edge_case_rows()])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
    output_rows = sorted((row["doc_id"], row["text"]) for row in records(docs_df))
    deduplicated_rows = [
        (301, original),
        (303, f"{generate_text(802, 40)} {passage}"),
        (304, "Write to [EMAIL]"),
    ]
    assert output_rows == [
        *clean_rows,
        *deduplicated_rows,
        make_edge_case_rows()[0],
        *make_edge_case_rows()[3:-2],
    ]

    packed_rows = records(corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)))
    expected = reference_chunks(output_rows, jobs.PACKING_TOKENIZER, 2048)
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == sorted(expected)


@pytest.fixture(scope="module")
def empty_corpus(spark, sample, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name in ("documents", "labels", "embeddings"):
        read_table(spark, sample, table_name).limit(0).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.language_model_scores,
        jobs.near_duplicate_groups,
        jobs.nearest_embeddings,
        jobs.personal_data_report,
        jobs.quality_verdicts,
        jobs.repeated_passages,
        jobs.token_round_trip,
        jobs.toxicity_scores,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, job):
    assert records(job(spark, empty_corpus)) == []

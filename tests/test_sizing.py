"""Tests that partition count, not partition size, grows with the input. All data is synthetic."""

import uuid
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from sanimart.analysis.care import care_episodes
from sanimart.definitions import load_sql_definition
from sanimart.operators.sizing import ROWS_PER_TASK_SETTING, estimate_partition_count
from sanimart.reports.dashboards import publish_dashboard_cube
from tests.datasets import CHRONIC, WATERBORNE, BASE_DIMENSION_ROWS
from tests.support import assert_same_rows, run_sql, create_isolated_session

SHARE = 100


@pytest.fixture
def small_tasks(spark):
    return create_isolated_session(spark, {ROWS_PER_TASK_SETTING: str(SHARE)})


def make_readmission_rows(num_admissions: int) -> list[dict]:
    """Build admission rows with skewed patient IDs.

    In each group of five, one row has a null patient ID, one has the shared ID 0,
    and three belong to the same patient.
    """
    return [
        {
            "id_paciente": {0: None, 1: 0}.get(i % 5, 1 + i // 5),
            "dt_internacao": date(2020, 12, 28) + timedelta(days=i * 3 % 11),
            "nu_dias_permanencia": i % 4,
            "id_estabelecimento": i % 7 or None,
            "id_cid10_categoria": WATERBORNE if i % 3 else CHRONIC,
        }
        for i in range(num_admissions)
    ]


def test_partition_count_scales_with_rows_and_is_at_least_default_parallelism(
    spark, small_tasks
):
    cores = spark.sparkContext.defaultParallelism
    row_counts = (0, cores * SHARE, cores * SHARE + 1, 50 * cores * SHARE)
    partition_counts = [
        estimate_partition_count(small_tasks.range(row_count))
        for row_count in row_counts
    ]
    assert partition_counts == [cores, cores, cores + 1, 50 * cores]
    with pytest.raises(ValueError, match=ROWS_PER_TASK_SETTING):
        estimate_partition_count(
            create_isolated_session(spark, {ROWS_PER_TASK_SETTING: "0"}).range(1)
        )


def test_dashboard_cube_task_count_scales_with_input_size(small_tasks, source):
    sc = small_tasks.sparkContext
    job_group = uuid.uuid4().hex
    min_tasks = sc.defaultParallelism + 30
    admissions = make_readmission_rows(min_tasks * SHARE)
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=admissions,
        snapshots=[{"id_nivel_saneamento": 1}]
    )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        cube_df = publish_dashboard_cube(small_tasks, source_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        cube_df, run_sql(load_sql_definition(publish_dashboard_cube), source_dir)
    )

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numCompletedTasks for stage in stages) >= min_tasks


def test_care_episodes_limits_partition_skew(small_tasks, source):
    source_dir = source(admissions=make_readmission_rows(40 * SHARE))
    episodes_df = care_episodes(small_tasks, source_dir)
    assert_same_rows(
        episodes_df, run_sql(load_sql_definition(care_episodes), source_dir)
    )

    # Exclude the shared patient ID: its admissions are pre-aggregated to one row per day.
    episodes_pdf = (
        episodes_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert (
        episodes_pdf[episodes_pdf.id_paciente > 0]
        .groupby("task")
        .admissions.sum()
        .max()
        <= 2 * SHARE
    )

"""Compare each job with its SQL definition, if it has one, on sample, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sanimart.definitions import has_sql_definition, load_sql_definition
from sanimart.jobs import discover_jobs
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    explain_plan,
    run_sql,
    create_isolated_session,
)

JOBS = {name: job for name, job in discover_jobs().items() if has_sql_definition(job)}

# These jobs use a different join strategy when their inputs are too large to broadcast.
LARGE_JOIN_JOBS = (
    "archive_old_admissions",
    "audit_consistency",
    "build_patient_profiles",
    "build_warehouse",
    "care_catchments",
    "check_foreign_keys",
    "check_unique",
    "cost_outliers",
    "ingest_integrated",
    "join_admission_details",
    "join_as_of",
    "link_duplicate_records",
    "merge_admission_changes",
    "reconcile_extract",
    "reload_reissued_files",
    "stream_repeated_aih",
    "transfer_pathways",
    "validated_load",
)
# These jobs return rows, or must create their tables, even when the input is empty.
ALWAYS_NON_EMPTY_JOBS = (
    "archive_old_admissions",
    "build_warehouse",
    "determinant_correlations",
    "ideal_cost_baseline",
    "merge_admission_changes",
    "named_views",
    "pediatric_stay_correlation",
    "profile_volume_coverage",
    "retry_rejected_admissions",
    "savings_at_ideal_cost",
    "savings_at_state_mean",
    "stream_latest_coverage",
    "stream_repeated_aih",
    "study_attrition",
    "upsert_dimensions",
    "waterborne_cost",
)
CASES = [
    *((name, dataset, "default") for dataset in ("messy", "sample") for name in JOBS),
    *((name, "messy", "no_broadcast") for name in LARGE_JOIN_JOBS),
    *((name, "empty", "default") for name in ALWAYS_NON_EMPTY_JOBS),
]
SETTINGS = {"default": {}, "no_broadcast": NO_BROADCAST}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected cases to a thread pool up front, since a single job leaves cores idle."""

    def run_job(name: str, source_dir: str, settings_key: str):
        result_df = JOBS[name](
            create_isolated_session(spark, SETTINGS[settings_key]), source_dir
        )
        return result_df.toArrow(), explain_plan(result_df)

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params["case"] for item in module_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, dataset, settings_key): pool.submit(
            run_job, name, request.getfixturevalue(dataset), settings_key
        )
        for name, dataset, settings_key in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(request, results, case):
    name, dataset, _ = case
    actual, plan = results[case].result()
    assert_same_rows(
        actual,
        run_sql(load_sql_definition(JOBS[name]), request.getfixturevalue(dataset)),
    )
    assert actual.num_rows > 0 or dataset == "empty"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

"""Tests for reports and analyses, using small datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from sanimart.analysis.care import bed_occupancy, care_episodes, readmissions
from sanimart.analysis.sanitation import (
    chronic_mortality_rate,
    stay_outcome_curves,
    waterborne_concentration_index,
    waterborne_cost,
)
from sanimart.analysis.savings import (
    BASELINE_MESSAGE,
    ideal_cost_aligned,
    ideal_cost_baseline,
)
from sanimart.cli import main
from sanimart.loading.events import register_inserts
from sanimart.models.mortality import mortality_gap_by_age
from sanimart.reports.details import (
    STUDY_EXPORT,
    export_study_period,
    join_as_of,
    join_same_year,
)
from sanimart.reports.mortality import (
    chronic_deaths_aligned,
    chronic_deaths_by_sanitation,
    refresh_mortality_report,
)
from sanimart.reports.views import register_views
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import Warehouse, open_warehouse
from tests.datasets import (
    CHRONIC,
    DIED,
    DISCHARGED,
    WATERBORNE,
    BASE_DIMENSION_ROWS,
    make_insert_event,
)
from tests.support import explain_plan, collect_sorted_rows

DEATH_ADMISSION = {"id_cid10_categoria": CHRONIC, "fl_obito": True}


def make_snapshot_row(
    reference_date: str, coverage=None, band: int | None = None, **columns
) -> dict:
    values = {"nu_perc_esgoto_tratado": coverage, "id_nivel_saneamento": band}
    return {"dt_referencia": reference_date, **values, **columns}


def stay(admission_date: str, days: int, **columns) -> dict:
    return {"dt_internacao": admission_date, "nu_dias_permanencia": days, **columns}


def test_death_is_counted_per_snapshot_unless_aligned(spark, source):
    snapshots = [
        make_snapshot_row(f"{year}-01-01", band=1 + (year > 2020))
        for year in (2019, 2020, 2021)
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=[DEATH_ADMISSION, DEATH_ADMISSION | {"fl_obito": None}],
        snapshots=snapshots,
    )
    columns = ["ds_nivel", "total_obitos"]
    per_snapshot_df = chronic_deaths_by_sanitation(spark, source_dir)
    assert collect_sorted_rows(per_snapshot_df[columns]) == [("alto", 1), ("baixo", 2)]
    assert collect_sorted_rows(chronic_deaths_aligned(spark, source_dir)[columns]) == [
        ("baixo", 1)
    ]


def test_mortality_report_pushes_down_death_filter_and_prunes_columns(spark, messy):
    plan = explain_plan(chronic_deaths_by_sanitation(spark, messy))
    assert "EqualTo(fl_obito,true)" in plan
    assert (
        "struct<id_cid10_categoria:bigint,id_municipio:bigint,fl_obito:boolean>" in plan
    )


def test_baseline_weights_admissions_by_qualifying_snapshot_count(spark, source):
    source_dir = source(
        admissions=[
            {"vl_total_internacao": 100},
            {"vl_total_internacao": 400, "id_municipio": 2},
        ],
        snapshots=[
            make_snapshot_row("2018-01-01", 90),
            make_snapshot_row("2019-01-01", "90.01"),
            make_snapshot_row("2020-01-01", 95),
            make_snapshot_row("2020-01-01", 95, id_municipio=2),
        ],
    )
    assert collect_sorted_rows(ideal_cost_baseline(spark, source_dir)) == [
        (200, f"{BASELINE_MESSAGE}200.00")
    ]
    assert collect_sorted_rows(ideal_cost_aligned(spark, source_dir)) == [(250,)]
    assert collect_sorted_rows(ideal_cost_baseline(spark, source_dir, above=95)) == [
        (None, None)
    ]


def test_low_coverage_threshold_is_exclusive_and_nulls_are_not_forward_filled(
    spark, source
):
    snapshots = [
        make_snapshot_row("2019-01-01", "49.99"),
        make_snapshot_row("2020-01-01", 50),
        make_snapshot_row("2021-01-01", 10),
        make_snapshot_row("2021-07-01", None),
    ]
    admissions = [
        stay(
            f"{year}-03-01",
            1,
            id_cid10_categoria=WATERBORNE,
            vl_total_internacao="10.50",
        )
        for year in range(2019, 2023)
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS, admissions=admissions, snapshots=snapshots
    )
    assert collect_sorted_rows(waterborne_cost(spark, source_dir)) == [
        (1, Decimal("10.50"))
    ]


def test_same_year_join_matches_future_snapshots_but_as_of_join_does_not(spark, source):
    snapshots = [
        make_snapshot_row("2020-01-01"),
        make_snapshot_row("2020-01-01"),
        make_snapshot_row("2020-07-01"),
    ]
    admissions = [
        stay(day, 1) for day in ("2019-12-31", "2020-03-01", "2020-07-01", "2023-01-01")
    ]
    source_dir = source(admissions=admissions, snapshots=snapshots)
    for job, expected in [
        (join_same_year, [None, 3, 3, None]),
        (join_as_of, [None, 2, 3, 3]),
    ]:
        id_pairs = collect_sorted_rows(
            job(spark, source_dir)["id_internacao", "id_indicador"]
        )
        assert [snapshot_id for _, snapshot_id in id_pairs] == expected


def test_readmission_window_is_1_to_30_days_after_discharge(spark, source):
    admissions = []
    for patient_id, (day, gap_days) in enumerate(
        (d, gap) for d in range(40) for gap in (0, 1, 30, 31)
    ):
        discharge_date, readmission_date = (
            date.fromordinal(737_500 + day + offset) for offset in (0, gap_days)
        )
        index_admission = {
            "id_cid10_categoria": CHRONIC,
            "dt_alta": discharge_date,
            "id_municipio": gap_days,
        }
        admissions.append(
            stay(discharge_date, 0, id_paciente=patient_id, **index_admission)
        )
        admissions.append(stay(readmission_date, 0, id_paciente=patient_id))
    rates_df = readmissions(spark, source(**BASE_DIMENSION_ROWS, admissions=admissions))
    assert dict(collect_sorted_rows(rates_df["id_municipio", "readmitted"])) == {
        0: 0,
        1: 40,
        30: 40,
        31: 0,
    }


def test_long_stay_merges_later_admissions_into_one_episode(spark, source):
    stays = [("01", 10, 1), ("02", 1, 2), ("12", -1, 1), ("14", 1, None)]
    admissions = [
        stay(f"2020-01-{day}", days, id_paciente=1, id_estabelecimento=facility_id)
        for day, days, facility_id in stays
    ]
    episodes_df = care_episodes(spark, source(admissions=admissions))
    assert collect_sorted_rows(
        episodes_df["episode_id", "ended_on", "admissions", "facilities"]
    ) == [
        (1, date(2020, 1, 12), 3, 2),
        (4, date(2020, 1, 15), 1, 0),
    ]


def test_bed_occupancy_splits_stays_at_month_boundaries(spark, source):
    stays = [stay("2020-01-30", 4), stay("2020-02-02", 1), stay("2020-03-01", 0)]
    admissions = [row | {"id_estabelecimento": 1} for row in stays]
    occupancy_df = bed_occupancy(
        spark, source(admissions=admissions, facilities=[{"nu_leitos_sus": 1}])
    )
    assert collect_sorted_rows(occupancy_df) == [
        (1, date(2020, 1, 1), 2, 1, date(2020, 1, 30), 2 / 31),
        (1, date(2020, 2, 1), 3, 2, date(2020, 2, 2), 3 / 29),
    ]


def test_outcome_curves_treat_transfers_as_censored(spark, source):
    stay_outcomes = [(1, DISCHARGED), (2, None), (2, None), (3, DIED)]
    admissions = [
        stay("2020-01-01", days, id_desfecho=outcome)
        | DEATH_ADMISSION
        | {"fl_obito": outcome == DIED}
        for days, outcome in stay_outcomes
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=admissions,
        snapshots=[make_snapshot_row("2020-01-01", 10)],
    )
    curves_df = stay_outcome_curves(spark, source_dir)[
        "day", "in_hospital", "dead", "discharged"
    ]
    assert collect_sorted_rows(curves_df) == [
        (1, 0.75, 0, 0.25),
        (2, 0.75, 0, 0.25),
        (3, 0, 0.75, 0.25),
    ]


def test_concentration_index_when_all_cases_are_in_lowest_income_quartile(
    spark, source
):
    snapshots = [
        make_snapshot_row(
            "2020-01-01",
            id_municipio=n,
            nu_populacao=population,
            vl_renda_media_per_capita=n,
        )
        for n, population in [(1, 100), (2, 300)]
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=[{"id_cid10_categoria": WATERBORNE}],
        snapshots=snapshots,
    )
    assert collect_sorted_rows(waterborne_concentration_index(spark, source_dir)) == [
        (2020, 400, 1, -0.75)
    ]


def test_mix_and_rate_effects_sum_to_mortality_gap(spark, messy):
    rates = dict(
        collect_sorted_rows(
            chronic_mortality_rate(spark, messy)["cohort", "death_rate"]
        )
    )
    effects = collect_sorted_rows(
        mortality_gap_by_age(spark, messy)["mix_effect", "rate_effect"]
    )
    assert sum(map(sum, effects)) == pytest.approx(rates["low"] - rates["high"])


def test_incremental_refresh_counts_new_deaths_and_snapshots_once(
    spark, source, target
):
    late_load = {"dt_carga_etl": "2025-01-01"}
    snapshots = [
        make_snapshot_row("2020-01-01", band=1),
        make_snapshot_row("2021-01-01", band=1, **late_load),
    ]
    deaths = [DEATH_ADMISSION | late_load, DEATH_ADMISSION]
    for admissions, expected in [
        (deaths, (1, 3)),
        (deaths, (4, 0)),
        ([*deaths, DEATH_ADMISSION], (4, 2)),
    ]:
        source_dir = source(
            **BASE_DIMENSION_ROWS, admissions=admissions, snapshots=snapshots
        )
        refreshed_df = refresh_mortality_report(spark, source_dir, target)
        assert collect_sorted_rows(refreshed_df["total_before", "added"]) == [expected]


def test_views_reflect_data_loaded_after_registration(spark, source, target):
    session = spark.newSession()
    source_tables = SourceFolder(
        session,
        source(
            **BASE_DIMENSION_ROWS,
            events=[make_insert_event(dt_recebimento="2026-04-30")],
        ),
    )
    warehouse = open_warehouse(session, target, source_tables)
    register_views(warehouse)
    assert session.table("vw_controle_carga_mensal").isEmpty()
    register_inserts(warehouse, source_tables.events)
    assert collect_sorted_rows(
        session.sql("SELECT * FROM vw_controle_carga_mensal")
    ) == [("2026-04", 1)]
    assert session.table("fato_internacoes").count() == 1


def test_new_export_supersedes_previous_export(spark, source, target):
    admissions = [
        stay(f"{year}-12-31", 1, id_cid10_categoria=WATERBORNE)
        for year in (2020, 2021, 2025)
    ]
    source_dir = source(**BASE_DIMENSION_ROWS, admissions=admissions)
    assert export_study_period(spark, source_dir, target).count() == 2
    first_export_dir = Warehouse(spark, target).export(STUDY_EXPORT)
    assert export_study_period(spark, source_dir, target, years=1).count() == 1
    assert Warehouse(spark, target).superseded_folders() == [first_export_dir]
    current_export_dir = Path(
        Warehouse(spark, target).export(STUDY_EXPORT).removeprefix("file:")
    )
    (csv_path,) = current_export_dir.rglob("*.csv")
    assert csv_path.parent.name == "year=2025"
    assert csv_path.read_text().startswith("id_internacao;icd_code;")


def test_cli_passes_options_and_writes_output(spark, source, target):
    source_dir = source(
        admissions=[{}], snapshots=[make_snapshot_row("2020-01-01", 60)]
    )
    main(
        ["ideal_cost_aligned", source_dir, "--above", "59.5", "--output", target], spark
    )
    assert collect_sorted_rows(spark.read.parquet(target)) == [(1,)]

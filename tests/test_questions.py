"""Tests for the study's analyses and reports, using synthetic rows and hand-computed results."""

from datetime import date

import pytest

from sanimart.analysis.growth import cost_growth_drivers
from sanimart.analysis.investment import spend_vs_investment
from sanimart.analysis.rates import (
    age_standardized_admission_rates,
    regional_inequality,
)
from sanimart.analysis.sanitation import pediatric_stay_correlation
from sanimart.analysis.savings import savings_at_state_mean
from sanimart.analysis.transfers import transfer_pathways
from sanimart.functions.demographics import AGE_BANDS
from sanimart.reports.dashboards import publish_dashboard_cube
from sanimart.reports.details import join_admission_details
from tests.datasets import CHRONIC, WATERBORNE, BASE_DIMENSION_ROWS
from tests.support import (
    NO_BROADCAST,
    explain_plan,
    collect_sorted_rows,
    create_isolated_session,
)


def make_coverage_rows(*percentages: int, **extra_columns) -> list[dict]:
    return [
        {
            "id_municipio": municipality_id,
            "nu_perc_esgoto_tratado": percentage,
            **extra_columns,
        }
        for municipality_id, percentage in enumerate(percentages, 1)
    ]


def test_pediatric_length_of_stay_correlates_with_untreated_sewage(spark, source):
    stays = [(1, 1, 0), (1, 1, 2), (2, 1, 3), (3, 1, 2), (3, 2, 90), (4, 1, 90)]
    source_dir = source(
        patients=[{"nu_idade_anos": 12}, {"nu_idade_anos": 13}],
        snapshots=make_coverage_rows(90, 80, 70, None),
        admissions=[
            {
                "id_municipio": municipality_id,
                "id_paciente": patient_id,
                "nu_dias_permanencia": days,
            }
            for municipality_id, patient_id, days in stays
        ],
    )
    # The (untreated sewage %, mean length of stay) points are (10, 1), (20, 3) and (30, 2).
    assert collect_sorted_rows(pediatric_stay_correlation(spark, source_dir)) == [
        (3, pytest.approx(0.5))
    ]


def test_spending_is_ranked_against_investment(spark, source):
    costs = [(1, WATERBORNE, 100), (1, CHRONIC, 999), (2, WATERBORNE, 60)]
    source_dir = source(
        **BASE_DIMENSION_ROWS
        | {
            "municipalities": [
                {"nu_populacao": population} for population in (10, 20, 10)
            ]
        },
        investments=[
            {"id_municipio": n, "vl_investimento": amount}
            for n, amount in enumerate((60, 20, 0), 1)
        ],
        admissions=[
            {
                "id_municipio": municipality_id,
                "id_cid10_categoria": category,
                "vl_total_internacao": cost,
            }
            for municipality_id, category, cost in costs
        ],
    )
    # Across all municipalities, investment totals 80 for a population of 40.
    ranked_rows = collect_sorted_rows(
        spend_vs_investment(spark, source_dir).drop("ds_municipio")
    )
    assert ranked_rows == [(1, 2, 3, 0.5, 6), (2, 1, 10, 3, pytest.approx(10 / 3))]


def test_savings_are_projected_from_slope_and_gap_to_state_mean(spark, source):
    source_dir = source(
        municipalities=[{"co_uf": 1}] * 3,
        snapshots=make_coverage_rows(20, 50, 80, nu_populacao=10),
        admissions=[
            {"id_municipio": n, "vl_total_internacao": cost}
            for n, cost in ((1, 600), (2, 300))
        ],
    )
    # Per-capita spending falls by 1 per coverage point; municipality 1 is 30 points below the mean.
    assert collect_sorted_rows(savings_at_state_mean(spark, source_dir))[
        0
    ] == pytest.approx((1, -1, 300))


def test_cube_counts_distinct_patients_in_every_grouping_set(spark, source):
    admissions = [
        {"id_paciente": 1, "id_cid10_categoria": WATERBORNE, "fl_obito": True},
        {"id_paciente": 1, "dt_internacao": "2021-01-01"},
        {"id_cid10_categoria": WATERBORNE},
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=admissions,
        snapshots=[{"id_nivel_saneamento": 1}],
    )
    cube_rows = collect_sorted_rows(publish_dashboard_cube(spark, source_dir))
    assert [row for row in cube_rows if row[0] in (0, 15)] == [
        (0, 1, 2020, "baixo", 1, 2, 4, 1, 1),
        (0, 1, 2021, None, None, 1, 2, 0, 1),
        (15, None, None, None, None, 3, 6, 1, 1),
    ]
    assert len(cube_rows) == 2 * 14 + 2


def test_equal_age_specific_rates_give_equal_standardized_rates(spark, source):
    def make_population_rows(
        municipality_id: int, band_populations: list[int]
    ) -> list[dict]:
        age_ranges = [
            {"nu_idade_min": b.youngest, "nu_idade_max": b.oldest} for b in AGE_BANDS
        ]
        base_row = {"id_municipio": municipality_id, "nu_ano": 2020}
        return [
            base_row | age_range | {"nu_populacao": n}
            for age_range, n in zip(age_ranges, band_populations)
        ]

    young_population = make_population_rows(1, [500, *[100] * 5])
    old_population = make_population_rows(2, [*[100] * 5, 500])
    withdrawn_population = [
        *make_population_rows(3, [100] * 6),
        *make_population_rows(3, [None]),
    ]
    elderly_admissions = [
        {"id_municipio": municipality_id, "id_paciente": 1}
        for municipality_id in (1, 2, 2, 2, 2, 2, 3)
    ]
    source_dir = source(
        populations=young_population + old_population + withdrawn_population,
        patients=[{"nu_idade_anos": 60}],
        admissions=[*elderly_admissions, {}],
    )
    assert collect_sorted_rows(age_standardized_admission_rates(spark, source_dir)) == [
        (1, 2020, 1000, 1, 1, 100, 300, 0, 0),
        (2, 2020, 1000, 5, 0, 500, 300, 0, 0),
    ]


def test_inequality_is_decomposed_by_geographic_level(spark, source):
    municipalities = [
        {"co_regiao": region, "co_uf": state}
        for region, state in ((1, 1), (1, 2), (2, 3), (2, 3))
    ]
    snapshots = make_coverage_rows(10, 30, 60, 100, nu_populacao=5)
    source_dir = source(
        municipalities=municipalities,
        snapshots=snapshots,
        admissions=[{"id_municipio": 9}],
    )
    _, coverage_row, waterborne_row = collect_sorted_rows(
        regional_inequality(spark, source_dir)
    )
    assert coverage_row[2:] == pytest.approx(
        (4, 50, 1150, 900 / 1150, 50 / 1150, 200 / 1150)
    )
    assert waterborne_row == (2020, "waterborne_rate", 4, 0, 0, None, None, None)


def test_cost_growth_is_decomposed_into_volume_mix_and_price(spark, source):
    procedure_costs = [(2018, "b", 1), (2020, None, 10), (2020, "a", 30)]
    procedure_costs += [
        (2021, None, 20),
        (2021, "a", 60),
        (2021, "a", 60),
        (2021, "b", 70),
    ]
    admissions = [
        {
            "dt_internacao": f"{year}-06-01",
            "co_procedimento": code,
            "vl_total_internacao": cost,
        }
        for year, code, cost in procedure_costs
    ]
    growth_df = cost_growth_drivers(
        spark, source(municipalities=[{}], admissions=admissions)
    )
    assert collect_sorted_rows(growth_df) == [
        (1, 2021, 4, 210, 2, 40, 140, 2, 1.75, 1.5)
    ]


def stay(
    patient: int | None,
    admission_day: int,
    facility_id: int | None,
    left: int | None = None,
) -> dict:
    discharge_fields = (
        {"id_desfecho": 1, "dt_alta": date(2020, 1, left)} if left else {}
    )
    foreign_keys = {"id_paciente": patient, "id_estabelecimento": facility_id}
    return (
        foreign_keys
        | {"dt_internacao": date(2020, 1, admission_day)}
        | discharge_fields
    )


def test_transfer_matches_first_admission_at_another_facility(spark, source):
    admissions = [stay(1, 1, 7, left=2), stay(1, 2, 7), stay(1, 3, 8), stay(1, 3, 9)]
    admissions += [
        stay(2, 4, None, left=4),
        stay(2, 4, None),
        stay(3, 1, 7, left=7),
        stay(3, 9, 8),
    ]
    admissions += [
        stay(4, 1, 7, left=9),
        stay(None, 1, 7, left=2),
        stay(1, 3, 7, left=2),
    ]
    source_dir = source(outcomes=[{"fl_transferencia": True}], admissions=admissions)
    assert [
        (row[0], *row[4:])
        for row in collect_sorted_rows(transfer_pathways(spark, source_dir))
    ] == [
        (1, "arrived", 3, 8, 1),
        (5, "arrived", 6, None, 0),
        (7, "not_arrived", None, None, None),
        (9, "pending", None, None, None),
        (10, "untraceable", None, None, None),
        (11, "untraceable", None, None, None),
    ]


def test_skewed_unidentified_patient_key_is_salted(spark, source):
    admissions = [
        stay(1 if n % 3 == 0 else n + 1, 1, n % 2, left=1) for n in range(30_000)
    ]
    outcomes = [{"fl_transferencia": True}]
    patients = [{"nu_idade_anos": 999}]
    source_dir = source(outcomes=outcomes, patients=patients, admissions=admissions)
    session = create_isolated_session(spark, NO_BROADCAST)
    details_df = join_admission_details(session, source_dir)
    assert "_salt" in explain_plan(details_df)
    assert collect_sorted_rows(details_df.groupBy("nu_idade_anos").count()) == [
        (None, 20_000),
        (999, 10_000),
    ]
    receiving_counts_df = (
        transfer_pathways(session, source_dir).groupBy("receiving_admission").count()
    )
    assert collect_sorted_rows(receiving_counts_df) == [
        (None, 20_000),
        (1, 5_000),
        (4, 5_000),
    ]

"""Validate sketches, samples and models against brute-force results or holdout accuracy."""

import random

import numpy as np
import pandas as pd
import pytest

from sanimart.analysis.billing import audit_sample
from sanimart.analysis.referrals import referral_hub_rank
from sanimart.analysis.summaries import approx_cost_quantiles, approx_distinct_patients
from sanimart.models.causal import investment_causal_effect
from sanimart.models.clusters import municipality_clusters
from sanimart.models.cost import admission_cost_model
from sanimart.models.forecast import forecast_state_cost
from sanimart.models.glm import maximize_likelihood
from sanimart.models.mortality import bootstrap_mortality_gap
from sanimart.models.regression import (
    adjusted_death_odds,
    coverage_fixed_effects,
    fit_two_way_fixed_effects,
    waterborne_rate_model,
)
from sanimart.models.risk import death_risk_model
from tests.datasets import CHRONIC, WATERBORNE, BASE_DIMENSION_ROWS
from tests.messy import MessyDataGenerator
from tests.support import create_df, query, collect_sorted_rows


def test_approx_distinct_patients_is_within_five_percent(spark, sample):
    exact = query(
        """SELECT ['state_year', 'state', 'year', 'total'][1 + grouping(co_uf, year)] AS level,
                  co_uf, year, count(*) AS admissions, count(DISTINCT id_paciente) AS exact
           FROM classified JOIN dim_municipio USING (id_municipio)
           WHERE id_paciente IS NOT NULL GROUP BY CUBE (co_uf, year)""",
        sample,
    )
    merged = (
        approx_distinct_patients(spark, sample).toPandas().merge(exact, how="outer")
    )
    assert len(merged) == len(exact)
    assert (
        (merged.patients - merged.exact).abs() <= np.maximum(2, 0.05 * merged.exact)
    ).all()


@pytest.mark.parametrize("tables", ["messy", "larger_sample"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    request, spark, tables
):
    source_dir = request.getfixturevalue(tables)
    sorted_values = query(
        """SELECT id_capitulo, year, count(*) AS admissions,
                  list_sort(list(vl_total_internacao::DOUBLE)) AS cost,
                  list_sort(list(nu_dias_permanencia)) AS stay
           FROM classified GROUP BY id_capitulo, year""",
        source_dir,
    )
    groups = (
        approx_cost_quantiles(spark, source_dir)
        .toPandas()
        .merge(sorted_values, how="outer")
    )
    assert len(groups) == len(sorted_values)
    for group in groups.to_dict("records"):
        for column in ("cost_p50", "cost_p90", "cost_p99", "stay_p50", "stay_p90"):
            metric, percentile = column.split("_p")
            group_size = group["admissions"]
            ranks = np.flatnonzero(group[metric] == float(group[column])) + 1
            assert (
                np.abs(ranks - int(percentile) / 100 * group_size).min()
                <= 0.002 * group_size + 1
            )


def test_audit_sample_is_uniform_and_weights_sum_to_population_size(spark, sample):
    population = query(
        """SELECT id_internacao, count(*) OVER stratum AS stratum_size,
                  (rank() OVER (stratum ORDER BY id_internacao) - 0.5) / stratum_size AS position
           FROM classified LEFT JOIN dim_municipio USING (id_municipio)
           WINDOW stratum AS (PARTITION BY co_uf, year)""",
        sample,
    )
    sampled = audit_sample(spark, sample).toPandas().merge(population)
    sizes = sampled.groupby(["co_uf", "year"], dropna=False).stratum_size.agg(
        ["size", "first"]
    )
    assert (sizes["size"] == np.minimum(30, sizes["first"])).all()
    assert sampled.weight.sum() == pytest.approx(len(population))
    assert sampled.position.mean() == pytest.approx(0.5, abs=0.02)


def test_hub_scores_satisfy_pagerank_equation(spark, messy):
    ranked = referral_hub_rank(spark, messy).toPandas().set_index("id_municipio")
    journeys = query("SELECT * FROM journey WHERE origin_id <> destination_id", messy)
    counts = pd.crosstab(journeys.origin_id, journeys.destination_id)
    weights = counts.reindex(index=ranked.index, columns=ranked.index, fill_value=0)
    transition_matrix = weights.div(weights.sum(axis=1), axis=0).fillna(1 / len(ranked))
    assert np.allclose(
        ranked.score,
        0.15 / len(ranked) + 0.85 * transition_matrix.T @ ranked.score,
        1e-8,
        0,
    )
    assert ranked.inflow.tolist() == weights.sum(axis=0).tolist()
    assert ranked.outflow.tolist() == weights.sum(axis=1).tolist()


def test_bootstrap_interval_matches_reference_with_more_resamples(spark, sample):
    counts = query(
        """SELECT count(*) FILTER (coverage < 50 AND died), count(*) FILTER (coverage < 50),
                  count(*) FILTER (coverage > 90 AND died), count(*) FILTER (coverage > 90)
           FROM aligned WHERE chronic AND coverage NOT BETWEEN 50 AND 90 GROUP BY id_municipio""",
        sample,
    ).to_numpy()

    def compute_mortality_gap(sums: np.ndarray):
        return sums[0] / sums[1] - sums[2] / sums[3]

    size = len(counts)
    resample_weights = np.random.default_rng(0).multinomial(
        size, np.full(size, 1 / size), 30_000
    )
    lower, upper = np.percentile(
        compute_mortality_gap((resample_weights @ counts).T), [2.5, 97.5]
    )
    result = bootstrap_mortality_gap(spark, sample).first()
    assert result[:2] == (
        size,
        pytest.approx(compute_mortality_gap(counts.sum(axis=0))),
    )
    assert result[2:] == pytest.approx((lower, upper), abs=0.06 * (upper - lower))


def test_mortality_gap_is_null_without_high_coverage_cohort(spark, source):
    admissions = [{"id_cid10_categoria": CHRONIC}]
    snapshots = [{"nu_perc_esgoto_tratado": 10}]
    source_dir = source(
        **BASE_DIMENSION_ROWS, admissions=admissions, snapshots=snapshots
    )
    assert collect_sorted_rows(bootstrap_mortality_gap(spark, source_dir)) == [
        (1, None, None, None)
    ]


def fit_poisson_newton(
    data: pd.DataFrame, inverse_link, variance_fn, offset=0.0
) -> dict[str, float]:
    """Fit a GLM to response column `y` by Newton's method and return exponentiated coefficients.

    Steps are damped so that no row's linear predictor changes by more than 1. This converges
    slowly but avoids overshooting.
    """
    features = data.drop(columns="y").astype(float)
    x = features.to_numpy()
    beta = np.zeros(features.shape[1])
    for _ in range(300):
        fitted = inverse_link(x @ beta + offset)
        step = np.linalg.solve(
            (x.T * variance_fn(fitted)) @ x, x.T @ (data.y.to_numpy() - fitted)
        )
        beta += step / max(1, np.abs(x @ step).max())
    return dict(zip(features, np.exp(beta), strict=True))


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_odds_ratios_match_row_level_logistic_regression(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    data = query(
        """SELECT 1 AS intercept, coverage < 50 AS low_coverage, nu_idade_anos / 10 AS age_decades,
                  (upper(rtrim(ds_sexo)) = 'M') IS true AS male, (nu_dias_uti > 0) IS true AS icu,
                  fl_internacao_eletiva IS true AS elective, died::INTEGER AS y
           FROM aligned JOIN dim_paciente USING (id_paciente)
           WHERE chronic AND nu_idade_anos BETWEEN 0 AND 130 AND coverage IS NOT NULL""",
        source_dir,
    )
    expected = fit_poisson_newton(
        data, lambda logit: 1 / (1 + np.exp(-logit)), lambda p: p * (1 - p)
    )
    fitted = collect_sorted_rows(adjusted_death_odds(spark, source_dir))
    assert {term: odds for term, odds, _ in fitted} == pytest.approx(expected, rel=1e-7)
    assert {count for _, _, count in fitted} == {len(data)}


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_rate_ratios_match_reference_poisson_regression(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    data = query(
        """SELECT 1 AS intercept, coverage / 10 AS sewage, nu_perc_agua_tratada / 10 AS water,
                  ln(vl_renda_media_per_capita / 1000) AS log_income, year - 2022 AS year,
                  waterborne_admissions AS y, nu_populacao::DOUBLE AS people
           FROM observed
           WHERE coverage + nu_perc_agua_tratada IS NOT NULL AND vl_renda_media_per_capita > 0""",
        source_dir,
    )
    population = data.pop("people").to_numpy()
    expected = fit_poisson_newton(
        data, np.exp, lambda mean: mean, offset=np.log(population)
    )
    fitted = collect_sorted_rows(waterborne_rate_model(spark, source_dir))
    assert {term: rate for term, rate, _ in fitted} == pytest.approx(
        expected, rel=1e-7, abs=0
    )
    assert {count for _, _, count in fitted} == {len(data)}


def test_logistic_regression_handles_perfect_separation(spark, source):
    admissions = [
        {
            "id_cid10_categoria": CHRONIC,
            "id_paciente": n,
            "nu_dias_uti": n - 1,
            "fl_obito": n > 1,
        }
        for n in (1, 2)
    ]
    snapshots = [{"nu_perc_esgoto_tratado": 10}]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=admissions,
        patients=[{}, {}],
        snapshots=snapshots,
    )
    assert [
        row.observations for row in adjusted_death_odds(spark, source_dir).collect()
    ] == [2] * 6


def test_rate_model_returns_finite_ratios_for_single_admission(spark, source):
    snapshots = [
        {
            "id_municipio": municipality_id,
            "nu_perc_esgoto_tratado": 10 * municipality_id,
            "nu_perc_agua_tratada": 100 - municipality_id**2,
            "vl_renda_media_per_capita": 500,
            "nu_populacao": 10**municipality_id,
        }
        for municipality_id in range(1, 10)
    ]
    source_dir = source(
        **BASE_DIMENSION_ROWS,
        admissions=[{"id_cid10_categoria": WATERBORNE}],
        snapshots=snapshots,
    )
    fitted = waterborne_rate_model(spark, source_dir).toPandas()
    assert np.isfinite(fitted.rate_ratio).sum() == 5


def test_fixed_effects_match_least_squares_with_dummy_variables(spark, messy):
    panel = query(
        """SELECT id_municipio, year, coverage::DOUBLE AS x,
                  1e5 * waterborne_admissions / nu_populacao AS y
           FROM observed WHERE coverage IS NOT NULL""",
        messy,
    )
    design_matrix = pd.get_dummies(
        panel.drop(columns="y"), columns=["id_municipio", "year"], dtype=float
    )
    assert coverage_fixed_effects(spark, messy).first() == (
        len(panel),
        panel.id_municipio.nunique(),
        panel.year.nunique(),
        pytest.approx(np.linalg.lstsq(design_matrix, panel.y)[0][0], rel=1e-9),
        pytest.approx(np.polyfit(panel.x, panel.y, 1)[0], rel=1e-9),
    )


def test_slope_is_none_when_coverage_is_collinear_with_fixed_effects(spark):
    panel_keys = [
        (entity, year) for entity in range(5) for year in range(4) if entity != year
    ]
    panel = [
        (entity, year, 0.1 * entity + 0.7 * year**2, entity * year)
        for entity, year in panel_keys
    ]
    schema = "id_municipio int, year int, x double, y double"
    assert fit_two_way_fixed_effects(create_df(spark, schema, panel)) is None


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_death_risk_outperforms_age_baseline_on_holdout_year(spark, sample):
    holdout = query(
        """SELECT id_internacao, died, coalesce(nu_idade_anos, -2) AS age
           FROM classified LEFT JOIN dim_paciente USING (id_paciente) WHERE year >= 2025""",
        sample,
    )
    scored = death_risk_model(spark, sample).toPandas().merge(holdout, how="outer")
    assert len(scored) == len(holdout)
    baseline_auc = compute_roc_auc(scored.died, scored.age)
    assert compute_roc_auc(scored.died, scored.risk) > max(0.75, baseline_auc)
    assert scored.risk.mean() == pytest.approx(scored.died.mean(), rel=0.15)


def test_cost_model_outperforms_median_baseline_on_holdout_year(spark, sample):
    training_costs = query(
        "SELECT vl_total_internacao::DOUBLE FROM classified WHERE year < 2025", sample
    )
    scored = admission_cost_model(spark, sample).toPandas()
    actual = scored.actual_cost.astype(float)
    median = np.median(training_costs)
    assert (scored.predicted_cost - actual).abs().mean() < 0.5 * (
        actual - median
    ).abs().mean()
    assert scored.predicted_cost.sum() == pytest.approx(actual.sum(), rel=0.05)


@pytest.mark.parametrize(
    ("job", "highest"), [(death_risk_model, 1), (admission_cost_model, 1e15)]
)
def test_models_score_messy_rows_without_label_leakage(spark, source, job, highest):
    tables = MessyDataGenerator(seed=2).tables()
    before = collect_sorted_rows(job(spark, source(**tables)))
    holdout_rows = [
        row for row in tables["admissions"] if row["dt_internacao"].year >= 2025
    ]
    for row in holdout_rows:
        row.update(fl_obito=not row["fl_obito"], id_desfecho=1, vl_total_internacao=1)
    after = collect_sorted_rows(job(spark, source(**tables)))

    assert len(before) == len(holdout_rows)
    assert all(0 <= prediction < highest for _, _, prediction in before)
    assert [row[2] for row in before] == [row[2] for row in after]


def test_risk_is_valid_probability_with_single_training_row(spark, source):
    source_dir = source(
        admissions=[{"dt_internacao": "2024-12-31"}, {"dt_internacao": "2025-01-01"}]
    )
    ((key, died, risk),) = collect_sorted_rows(death_risk_model(spark, source_dir))
    assert (key, died) == (2, False)
    assert 0 < risk < 1


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, larger_sample):
    baselines = query(
        """SELECT co_uf, make_date(2025, month(dt_internacao), 1) AS month,
                  (sum(vl_total_internacao) FILTER (year = 2024))::DOUBLE AS last_year,
                  (sum(sum(vl_total_internacao)) OVER (PARTITION BY co_uf))::DOUBLE / 72 AS usual
           FROM classified JOIN dim_municipio USING (id_municipio)
           WHERE year < 2025 GROUP BY co_uf, month""",
        larger_sample,
    )
    merged = forecast_state_cost(spark, larger_sample).toPandas().merge(baselines)
    predictions = merged[["forecast_cost", "last_year", "usual"]]
    mae = predictions.sub(merged.actual_cost.astype(float), axis=0).abs().mean()
    assert mae.forecast_cost < 0.9 * min(mae.last_year, mae.usual)


def test_forecast_trains_only_on_prior_months(spark, source):
    training_rows = [
        {"dt_internacao": f"2024-{month:02d}-15"} for month in range(7, 13)
    ]
    holdout_rows = [
        {"dt_internacao": "2025-01-01", "id_municipio": municipality_id}
        for municipality_id in (1, 1, 2, 9)
    ]
    admissions = [
        row | {"vl_total_internacao": 100} for row in training_rows + holdout_rows
    ]
    forecast_df = forecast_state_cost(
        spark, source(admissions=admissions, municipalities=[{}, {}])
    )
    assert (
        collect_sorted_rows(forecast_df["co_uf", "forecast_cost"])
        == [(1, 100)] * 12 + [(2, 0)] * 12
    )


def test_k_means_is_deterministic_and_converges(spark, sample):
    clusters_df = municipality_clusters(spark, sample)
    assert collect_sorted_rows(clusters_df) == collect_sorted_rows(
        municipality_clusters(spark, sample)
    )
    latest_indicators = query(
        """SELECT DISTINCT ON (id_municipio) id_municipio, nu_perc_esgoto_tratado AS sewage,
                  nu_perc_agua_tratada AS water, vl_renda_media_per_capita AS income, nu_idhm
           FROM fato_indicadores_sociais
           WHERE sewage + water + income + nu_idhm IS NOT NULL AND nu_populacao > 0
           ORDER BY dt_referencia DESC, id_indicador DESC""",
        sample,
    )
    merged = latest_indicators.merge(clusters_df.toPandas(), how="outer")
    features = merged[
        ["sewage", "water", "income", "nu_idhm", "waterborne_rate"]
    ].astype(float)
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(merged.cluster_id).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert centroids.sewage.is_monotonic_increasing
    assert (distances.argmin(axis=1) + 1 == merged.cluster_id).all()
    assert np.allclose(distances.min(axis=1), merged.distance)


def test_cluster_count_is_capped_by_distinct_points(spark, source):
    shared_features = {
        "nu_perc_agua_tratada": 9,
        "vl_renda_media_per_capita": 9,
        "nu_idhm": "0.1",
    }
    snapshots = [
        shared_features
        | {
            "id_municipio": municipality_id,
            "nu_perc_esgoto_tratado": coverage,
            "nu_populacao": 9,
        }
        for municipality_id, coverage in enumerate([70, 20, 70])
    ]
    clusters_df = municipality_clusters(spark, source(snapshots=snapshots))
    assert collect_sorted_rows(clusters_df) == [
        (0, 0, 2, 0),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
    ]


def test_recovers_simulated_treatment_effect_despite_common_trend(spark, source):
    rng = random.Random(0)
    municipality_ids = range(1, 41)
    treatment_years = {
        municipality_id: 2021 + municipality_id % 2
        for municipality_id in municipality_ids[:10]
    }
    admissions = []
    expected_avoided = dict.fromkeys(range(-3, 4), 0)
    for municipality_id in municipality_ids:
        baseline = rng.randint(1, 3) + (municipality_id in treatment_years)
        for year in range(2019, 2025):
            case_count = 2 * baseline * (year - 2018)
            if year > treatment_years.get(municipality_id, year):
                case_count //= 2
                expected_avoided[year - treatment_years[municipality_id]] += case_count
            admission = {"id_cid10_categoria": WATERBORNE, "vl_total_internacao": 10}
            admissions += [
                admission
                | {"id_municipio": municipality_id, "dt_internacao": f"{year}-06-01"}
            ] * case_count
    investment = {"ds_tipo_investimento": "Rede de esgoto", "vl_investimento": 1000}
    source_dir = source(
        **BASE_DIMENSION_ROWS
        | {
            "municipalities": [
                {"nu_populacao": 10, "co_regiao": 1} for _ in municipality_ids
            ]
        },
        admissions=admissions,
        investments=[
            investment
            | {"id_municipio": municipality_id, "dt_referencia": f"{year}-01-01"}
            for municipality_id, year in treatment_years.items()
        ],
    )
    effects = (
        investment_causal_effect(spark, source_dir)
        .toPandas()
        .set_index("years_since_works")
    )
    assert effects.avoided_admissions.to_dict() == pytest.approx(
        expected_avoided, abs=1e-6
    )
    assert np.allclose(effects.avoided_cost, 10 * effects.avoided_admissions)
    assert sorted(effects.index[effects.placebo]) == [-3, -2, -1]
    assert effects.avoided_admissions_se[1] > 0


def test_maximize_likelihood_iterates_until_convergence_or_raises():
    def slow_converging_objective(beta):
        return -((beta[0] - 3) ** 2) / 2, 3 - beta, np.array([[50.0]])

    assert maximize_likelihood(slow_converging_objective, np.zeros(1)) == pytest.approx(
        [3], abs=1e-3
    )
    with pytest.raises(ArithmeticError):
        maximize_likelihood(
            lambda beta: (-abs(beta[0]), np.ones(1), np.eye(1)), np.zeros(1)
        )


def test_forecast_uses_full_history(spark, source):
    months = [
        f"{year}-{month:02d}-01" for year in range(2019, 2025) for month in range(1, 13)
    ]
    admissions = [
        {"dt_internacao": d, "vl_total_internacao": 90 if d < "2020" else 100}
        for d in months
    ]
    forecast_df = forecast_state_cost(
        spark, source(admissions=admissions, municipalities=[{}])
    )
    assert all(100 < row.forecast_cost < 105 for row in forecast_df.collect())

"""Predict admission costs with a model based on the hospital billing formula:

    cost = tariff * (1 + daily growth * length of stay) + ICU rate * ICU days

The tariff is looked up by procedure, falling back to the diagnosis and then to a global default.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from sanimart.functions.numbers import safe_divide
from sanimart.operators.joins import broadcast_if_small
from sanimart.plans.measures import admitted_before
from sanimart.sources.scratch import materialize
from sanimart.sources.store import Load
from sanimart.sources.warehouse import Warehouse, open_tables, open_warehouse

COST_MODEL = "cost_model"
# Tariff lookup tables and their join keys, in order of precedence.
TARIFFS = {
    "cost_model_procedures": "co_procedimento",
    "cost_model_diagnoses": "id_cid10_categoria",
}
# Round the rates so that results are deterministic regardless of task completion order.
RATE_DIGITS = 6


def admission_cost_model(
    spark: SparkSession, source: str, target: str | None = None, from_year: int = 2025
) -> DataFrame:
    """Train the cost model on admissions before `from_year` and predict costs from that year on.

    The model is saved to `target`, and predictions are made from the saved copy.
    """
    admissions_df = open_tables(spark, source).admissions
    in_training_period = admitted_before(from_year)
    warehouse = open_warehouse(spark, target)
    with warehouse.load() as load:
        fit_cost_model(
            load,
            admissions_df.filter(
                in_training_period & (col("vl_total_internacao") >= 0)
            ),
        )
    return predict_cost(warehouse, admissions_df.filter(~in_training_period))


def _length_of_stay() -> Column:
    return greatest("nu_dias_permanencia", lit(0))


def _icu_days() -> Column:
    """Return ICU days. Values above the length of stay are data entry errors and count as 0."""
    return when(
        col("nu_dias_uti").between(0, _length_of_stay()), col("nu_dias_uti")
    ).otherwise(0)


def _with_tariff(
    df: DataFrame, tariffs: dict[str, DataFrame], default_tariff: float
) -> DataFrame:
    for name, key in TARIFFS.items():
        df = df.join(
            broadcast_if_small(tariffs[name].withColumnRenamed("tariff", name)),
            key,
            "left",
        )
    return df.withColumn("tariff", coalesce(*TARIFFS, lit(default_tariff)))


def _rate(df: DataFrame, numerator: Column, denominator: Column) -> float:
    """Return sum(numerator) / sum(denominator), or 0 if the ratio is undefined or negative."""
    rate = df.agg(safe_divide(F.sum(numerator), F.sum(denominator))).first()[0] or 0.0
    return max(round(rate, RATE_DIGITS), 0.0)


def fit_cost_model(load: Load, admissions_df: DataFrame) -> None:
    """Fit and save the model, using moments aggregated by procedure and diagnosis in one pass."""
    terms = {
        "n": lit(1),
        "cost": col("vl_total_internacao"),
        "stay": _length_of_stay(),
        "stay_squared": _length_of_stay() * _length_of_stay(),
        "cost_by_stay": col("vl_total_internacao") * _length_of_stay(),
        "icu_days": _icu_days(),
    }
    agg_exprs = [F.sum(name).alias(name) for name in terms]
    group_cols = [*TARIFFS.values(), (col("icu_days") > 0).alias("in_icu")]
    moments_df = materialize(
        admissions_df.withColumns(terms).groupBy(*group_cols).agg(*agg_exprs)
    )
    non_icu_df = moments_df.filter(~col("in_icu"))
    n, cost, stay, stay_squared, cost_by_stay, icu_days = (
        col(t).cast("double") for t in terms
    )

    # Within a procedure, cost is linear in length of stay. Daily growth is slope / intercept.
    s_xy = cost_by_stay - cost * stay / n
    s_xx = stay_squared - stay * stay / n
    by_procedure_df = non_icu_df.groupBy("co_procedimento").agg(*agg_exprs)
    daily_growth = _rate(by_procedure_df, s_xy, (s_xx * cost - s_xy * stay) / n)

    billed_units = n + daily_growth * stay
    default_tariff = _rate(non_icu_df, cost, billed_units)
    tariffs = {
        name: non_icu_df.groupBy(key)
        .agg(*agg_exprs)
        .select(key, (cost / billed_units).alias("tariff"))
        .dropna()
        for name, key in TARIFFS.items()
    }
    icu_df = _with_tariff(moments_df.filter("in_icu"), tariffs, default_tariff)
    icu_rate = _rate(icu_df, cost - col("tariff") * billed_units, icu_days)

    for name, tariff_df in tariffs.items():
        load.replace(name, tariff_df)
    load.record(
        COST_MODEL,
        {"tariff": default_tariff, "daily_growth": daily_growth, "icu_rate": icu_rate},
    )


def predict_cost(warehouse: Warehouse, admissions_df: DataFrame) -> DataFrame:
    """Return each admission's actual cost and the cost predicted by the saved model."""
    model_params = warehouse.progress(COST_MODEL)
    tariffs = {name: warehouse.read(name) for name in TARIFFS}
    base_cost = col("tariff") * (1 + model_params["daily_growth"] * _length_of_stay())
    return _with_tariff(admissions_df, tariffs, model_params["tariff"]).select(
        "id_internacao",
        col("vl_total_internacao").alias("actual_cost"),
        (base_cost + model_params["icu_rate"] * _icu_days()).alias("predicted_cost"),
    )

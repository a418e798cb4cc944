"""Parsing and validation for raw lines of published indicators and payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lower,
    max_by,
    struct,
    trim,
    when,
    year,
)

from sanimart.functions.parsing import (
    normalize_decimal_comma,
    period_start,
    round_and_cast,
)
from sanimart.functions.text import first_matching_label, trim_to_null
from sanimart.model import INVESTMENTS, SNAPSHOTS
from sanimart.plans.geography import match_municipality
from sanimart.plans.rules import is_allowed
from sanimart.plans.snapshots import COVERAGE, DEVELOPMENT, INCOME, POPULATION, WATER

# Published variable names and the snapshot columns they map to.
SEWAGE_VARIABLE = "esgoto_tratado"
POPULATION_VARIABLE = "populacao"
VARIABLES = {
    SEWAGE_VARIABLE: COVERAGE,
    "agua_tratada": WATER,
    "renda_per_capita": INCOME,
    "idhm": DEVELOPMENT,
    POPULATION_VARIABLE: POPULATION,
}
PAYMENT_VARIABLE = "investimento"


def _parse_and_match_municipality(
    lines: DataFrame, municipalities: DataFrame, variables: Sequence[str]
) -> DataFrame:
    parsed_df = lines.withColumns(
        {
            "raw": struct(*lines.columns),
            "variable": lower(trim("ds_variavel")),
            "dt_referencia": period_start("ds_periodo"),
            "numeral": normalize_decimal_comma("ds_valor"),
        }
    )
    return match_municipality(
        parsed_df.filter(col("variable").isin(*variables)), municipalities
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def parse_indicator_lines(
    lines: DataFrame,
    municipalities: DataFrame,
    variables: Sequence[str] = tuple(VARIABLES),
) -> DataFrame:
    """Parse the lines for `variables`, putting each value in its corresponding snapshot column.

    Also adds `id_municipio`, `dt_referencia` and `reject_reason`, which is null for valid lines.
    """
    parsed_cols = {}
    for variable in variables:
        field = SNAPSHOTS[VARIABLES[variable]]
        value = round_and_cast(
            when(col("variable") == variable, col("numeral")), field.type
        )
        parsed_cols[field.name] = when(is_allowed(field, value), value)
    reject_conditions = {
        "municipality": col("id_municipio").isNull(),
        "period": _is_not_true(
            is_allowed(SNAPSHOTS["ds_ano_referencia"], year("dt_referencia"))
        ),
        "value": coalesce(*parsed_cols).isNull(),
    }
    return (
        _parse_and_match_municipality(lines, municipalities, variables)
        .withColumns(parsed_cols)
        .withColumn("reject_reason", first_matching_label(reject_conditions))
    )


def get_latest_revisions(valid_lines: DataFrame) -> DataFrame:
    """Return the most recently received value of each indicator per municipality and date."""
    revision_order = struct("dt_recebimento", "id_linha")
    latest_values = [
        max_by(column, when(col(column).isNotNull(), revision_order)).alias(column)
        for column in VARIABLES.values()
    ]
    return valid_lines.groupBy("id_municipio", "dt_referencia").agg(*latest_values)


def parse_payment_lines(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Parse payment lines, adding `id_municipio`, `dt_referencia`, `amount` and `reject_reason`."""
    type_field = INVESTMENTS["ds_tipo_investimento"]
    amount_field = INVESTMENTS["vl_investimento"]
    parsed_cols = {
        type_field.name: trim_to_null(type_field.name),
        "amount": round_and_cast(col("numeral"), amount_field.type),
    }
    reject_conditions = {
        "municipality": col("id_municipio").isNull(),
        "period": col("dt_referencia").isNull(),
        "kind": _is_not_true(length(type_field.name) <= type_field.max_length),
        "value": _is_not_true(is_allowed(amount_field, col("amount"))),
    }
    return (
        _parse_and_match_municipality(lines, municipalities, [PAYMENT_VARIABLE])
        .withColumns(parsed_cols)
        .withColumn("reject_reason", first_matching_label(reject_conditions))
    )

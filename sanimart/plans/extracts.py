"""Parsing and column mapping for raw hospital extract lines.

The integrated source uses ISO dates and decimal points; the hospital source uses yyyyMMdd and
decimal commas. Each line is parsed with the formats of its own source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sanimart.functions import parsing
from sanimart.functions.text import category_code, upper_initial, trim_to_null
from sanimart.model import HOSPITAL_SOURCE, INTEGRATED_SOURCE

DATE_FIELDS = ("dt_internacao", "dt_alta")
NUMBER_FIELDS = {
    "vl_total": "decimal(12,2)",
    "nu_idade": "smallint",
    "nu_dias_permanencia": "smallint",
    "co_desfecho": "smallint",
    "co_municipio": "int",
    "co_cnes": "int",
}


def is_integrated() -> Column:
    return col("ds_fonte") == INTEGRATED_SOURCE


def filter_hospital_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("ds_fonte") == HOSPITAL_SOURCE)


def get_latest_deliveries(lines: DataFrame) -> DataFrame:
    """Return each file's latest delivery time. That delivery fully supersedes earlier ones."""
    return lines.groupBy("ds_arquivo").agg(
        F.max("dt_recebimento").alias("dt_recebimento")
    )


def _choose_by_source(integrated_expr: Column, hospital_expr: Column) -> Column:
    return when(is_integrated(), integrated_expr).otherwise(hospital_expr)


def numeral(field: str) -> Column:
    """Normalize a numeric field's text, returning null if it doesn't match its source's format."""
    if field != "vl_total":
        return parsing.normalize_integer(field)
    return _choose_by_source(
        parsing.normalize_decimal_point(field), parsing.normalize_decimal_comma(field)
    )


def parse_field(field: str) -> Column:
    """Parse a date or numeric field to its data type, returning null if missing or malformed."""
    if field in NUMBER_FIELDS:
        return numeral(field).try_cast(NUMBER_FIELDS[field])
    return _choose_by_source(
        parsing.parse_iso_date(field), parsing.parse_compact_date(field)
    )


def admission_column_mapping() -> dict[str, Column]:
    """Map warehouse column names to the expressions that parse them from an extract line."""
    return {
        "dt_internacao": parse_field("dt_internacao"),
        "dt_alta": parse_field("dt_alta"),
        "co_categoria": category_code(trim_to_null("co_cid")),
        "nu_idade_anos": parse_field("nu_idade"),
        "ds_sexo": upper_initial("ds_sexo"),
        "vl_total_internacao": parse_field("vl_total"),
        "nu_dias_permanencia": parse_field("nu_dias_permanencia"),
        "co_procedimento": trim_to_null("co_procedimento"),
        "co_desfecho": parse_field("co_desfecho"),
        "co_cnes": parse_field("co_cnes"),
        "co_aih": trim_to_null("co_aih"),
    }

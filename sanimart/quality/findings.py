"""Shared output schema for data quality findings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from sanimart.functions.text import all_matching_labels
from sanimart.model import Table
from sanimart.plans.rules import Violations


def report_violations(
    df: DataFrame, table: Table, violations: Violations, label_col: str = "rule"
) -> DataFrame:
    """Return `table_name`, `row_key` and the violation name for each row's violations, in one pass."""
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        explode(all_matching_labels(violations)).alias(label_col),
    )

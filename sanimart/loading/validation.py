"""Validates rows against their table's declared rules and separates valid from rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sanimart.functions.text import all_matching_labels
from sanimart.model import Table
from sanimart.plans import rules
from sanimart.sources.scratch import materialize

BROKEN_RULES = "broken_rules"


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores the rejected rows of a table or feed."""
    return f"rejected_{table.name}"


def validate_rows(
    rows: DataFrame,
    table: Table,
    parent_keys: rules.ParentKeys | None = None,
    required: rules.Violations | None = None,
    **extra_rules: rules.Violations,
) -> DataFrame:
    """Add a `broken_rules` column listing every rule a row violates, or null for a valid row.

    `parent_keys` holds the valid values for each foreign key to check. `required` overrides the
    table's own not-null checks.
    """
    checked, duplicates = rules.check_natural_keys(rows, table)
    checked, orphans = rules.check_links(checked, table.key, parent_keys or {})
    violations = rules.prefix_violations(
        required=rules.null_violations(table) if required is None else required,
        check=rules.value_violations(table),
        length=rules.length_violations(table),
        unique=duplicates,
        link=orphans,
        **extra_rules,
    )
    return checked.select(
        *rows.columns, all_matching_labels(violations).alias(BROKEN_RULES)
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(col(BROKEN_RULES).isNull()).drop(BROKEN_RULES)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col(BROKEN_RULES).isNotNull())


class ParsedLines:
    """Materialized parse results: typed `value_columns` for valid lines, raw text for rejected ones.

    The input must have `id_linha`, `reject_reason` (null if valid) and the original line as `raw`.
    """

    def __init__(self, lines: DataFrame, value_columns: Sequence[str]):
        self._is_sound = col("reject_reason").isNull()
        self._lines = materialize(
            lines.select(
                "id_linha",
                "reject_reason",
                *(
                    when(self._is_sound, col(name)).alias(name)
                    for name in value_columns
                ),
                when(~self._is_sound, col("raw")).alias("raw"),
            )
        )

    @property
    def verdicts(self) -> DataFrame:
        """All lines, each with either its `reject_reason` or its parsed values."""
        return self._lines.drop("raw")

    @property
    def sound(self) -> DataFrame:
        return self.verdicts.filter(self._is_sound).drop("reject_reason")

    @property
    def faulty(self) -> DataFrame:
        return self._lines.filter(~self._is_sound).select("raw.*", "reject_reason")

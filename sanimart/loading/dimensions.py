"""Validated batch upserts to the dimension tables, for either warehouse layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from sanimart.functions.dates import timestamp_ntz_literal
from sanimart.functions.parsing import round_and_cast
from sanimart.functions.text import (
    all_matching_labels,
    category_code,
    normalize_code,
    first_matching_label,
    full_match,
    trim_to_null,
)
from sanimart.loading.geography import derived_municipality_columns
from sanimart.loading.inserts import append_rows
from sanimart.loading.keys import with_surrogate_keys
from sanimart.loading.validation import BROKEN_RULES, filter_valid_rows, rejected
from sanimart.model import CATEGORY, DISEASES, GROUP, MUNICIPALITIES, OUTCOMES, Table
from sanimart.operators.joins import broadcast_if_small, without
from sanimart.operators.reshaping import last_per_key, union_all
from sanimart.plans import rules
from sanimart.plans.diseases import match_codes_to_ranges
from sanimart.plans.figures import POPULATION_VARIABLE, parse_indicator_lines
from sanimart.plans.measures import is_true
from sanimart.plans.snapshots import POPULATION
from sanimart.sources.readers import with_declared_columns
from sanimart.sources.scratch import materialize
from sanimart.sources.store import Load
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import open_warehouse

REJECTED_DIMENSION_CHANGES = "rejected_dimension_changes"
OUTCOME_FLAGS = ("fl_obito", "fl_alta", "fl_transferencia")
DENSITY = "nu_densidade_demo"


def upsert_dimensions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upserts populations, new disease codes and outcome flags into their dimensions.

    Updates each municipality with its latest parseable population, inserts diagnosed categories
    missing from the disease list, and replaces null outcome flags with false. Returns the `action`
    for each proposed change. Rejected changes are not applied and are stored with their violations.
    """
    sources = SourceFolder(spark, source)
    warehouse = open_warehouse(spark, target, sources)
    populations = _get_latest_populations(sources.figures, warehouse.municipalities)
    outcome_flags = warehouse.outcomes.select(
        OUTCOMES.key, *(is_true(f).alias(f) for f in OUTCOME_FLAGS)
    )
    diagnosis_codes = sources.extract.select(
        category_code(trim_to_null("co_cid")).alias("co_cid")
    )

    def format_results(
        table: Table, df: DataFrame, key_col: str, *output_cols: str
    ) -> DataFrame:
        return df.select(
            lit(table.name).alias("table_name"),
            col(key_col).cast("string").alias("offer"),
            "action",
            *(
                when(col(BROKEN_RULES).isNull(), col(name)).alias(name)
                for name in output_cols
            ),
            to_json("offered").alias("offered"),
            BROKEN_RULES,
        )

    with warehouse.load() as load:
        municipality_results = update_rows(load, MUNICIPALITIES, populations)
        category_results = add_categories(load, warehouse.diseases, diagnosis_codes)
        results = union_all(
            [
                format_results(
                    MUNICIPALITIES,
                    municipality_results,
                    MUNICIPALITIES.key,
                    POPULATION,
                    DENSITY,
                ),
                format_results(
                    DISEASES, category_results, "co_cid", "id_cid", "id_pai"
                ),
                format_results(
                    OUTCOMES, update_rows(load, OUTCOMES, outcome_flags), OUTCOMES.key
                ),
            ]
        )
        dedup_keys = ["table_name", "offer", "offered"]
        rejected_changes = rejected(results).select(*dedup_keys, BROKEN_RULES)
        load.append(
            REJECTED_DIMENSION_CHANGES,
            warehouse.unseen(REJECTED_DIMENSION_CHANGES, rejected_changes, *dedup_keys),
        )
    return results.drop("offered", BROKEN_RULES)


def _get_latest_populations(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    parsed = (
        parse_indicator_lines(lines, municipalities, [POPULATION_VARIABLE])
        .filter(col("reject_reason").isNull() | (col("reject_reason") == "value"))
        .withColumn(
            POPULATION, round_and_cast(col("numeral"), MUNICIPALITIES[POPULATION].type)
        )
        .dropna(subset=POPULATION)
    )
    key = MUNICIPALITIES.key
    order_cols = ["dt_referencia", "dt_recebimento", "id_linha"]
    return last_per_key(
        parsed.select(key, POPULATION, *order_cols), [key], order_cols
    ).drop(*order_cols)


def update_rows(load: Load, table: Table, changes: DataFrame) -> DataFrame:
    """Updates existing dimension rows. `changes` has one row per key, with the columns to set.

    Returns each change as `offered`, with the resulting row, its `action` and its violations.
    Column rules apply only to the changed columns, so an existing violation in another column does
    not block the update. Foreign keys and natural keys cannot be updated.
    """
    existing = load.read(table.name)
    columns = changes.drop(table.key).columns
    immutable_cols = {
        *sum(table.natural_keys, ()),
        *(field.name for field in table.fields if field.parent),
    }
    if invalid_cols := [
        name
        for name in columns
        if name in immutable_cols or name not in existing.columns
    ]:
        raise ValueError(
            f"These columns of {table.name} cannot be updated: {', '.join(invalid_cols)}"
        )

    def filter_applicable(violations: rules.Violations) -> rules.Violations:
        return {
            name: violations[name]
            for name in (*columns, *table.row_checks)
            if name in violations
        }

    violations = rules.prefix_violations(
        unknown={table.key: col("stored").isNull()},
        required=filter_applicable(rules.null_violations(table)),
        check=filter_applicable(rules.value_violations(table)),
        length=filter_applicable(rules.length_violations(table)),
    )
    derived_cols = derived_municipality_columns() if table is MUNICIPALITIES else {}
    proposed = col("offered")
    actions = {
        "rejected": col(BROKEN_RULES).isNotNull(),
        "unchanged": proposed == col("stored"),
    }
    results = materialize(
        changes.select(table.key, struct(*columns).alias("offered"))
        .join(existing.withColumn("stored", struct(*columns)), table.key, "left")
        .withColumns({name: proposed[name] for name in columns})
        .withColumns({**derived_cols, BROKEN_RULES: all_matching_labels(violations)})
        .withColumn("action", first_matching_label(actions, otherwise="updated"))
    )

    def set_if_updated(name: str, value: Column) -> Column:
        return when(proposed.isNull(), col(name)).otherwise(value)

    updates = results.filter(col("action") == "updated").select(table.key, proposed)
    if not updates.isEmpty():
        new_values = {name: proposed[name].cast(table[name].type) for name in columns}
        if "dt_atualizacao" in existing.columns:
            new_values["dt_atualizacao"] = timestamp_ntz_literal(load.started_at)
        merged = existing.join(broadcast_if_small(updates), table.key, "left")
        merged = merged.withColumns(
            {name: set_if_updated(name, value) for name, value in new_values.items()}
        )
        load.replace(table.name, merged.withColumns(derived_cols).drop("offered"))
    return results


def add_categories(load: Load, diseases: DataFrame, codes: DataFrame) -> DataFrame:
    """Inserts new, well-formed `co_cid` codes as categories, assigning their group by code range.

    Returns each new code as `offered`, with its `action` and, if inserted, `id_cid` and `id_pai`.
    """
    level, code = col("tp_nivel"), col("co_cid")
    existing_codes = diseases.filter(level == CATEGORY).select(
        normalize_code(code).alias("co_cid")
    )
    format_violations = rules.prefix_violations(
        format={"co_cid": ~full_match(code, "[A-Z][0-9][0-9]")}
    )
    new_codes = without(materialize(codes.dropna().distinct()), existing_codes)
    validated = new_codes.withColumn(
        BROKEN_RULES, all_matching_labels(format_violations)
    )

    group_matches = match_codes_to_ranges(
        filter_valid_rows(validated), diseases.filter(level == GROUP)
    )
    categories = filter_valid_rows(validated).join(
        broadcast_if_small(group_matches), "co_cid", "left"
    )
    attributes = {
        "id_pai": col("container_id"),
        "tp_nivel": lit(CATEGORY),
        "ds_cid": code,
    }
    keyed = with_surrogate_keys(
        load, categories.withColumns(attributes), ["co_cid"], DISEASES
    )
    append_rows(load, DISEASES, with_declared_columns(keyed, DISEASES))
    action = when(col(BROKEN_RULES).isNull(), "inserted").otherwise("rejected")
    return union_all([keyed, rejected(validated)]).withColumns(
        {"offered": struct(code), "action": action}
    )

"""The disease hierarchy (chapter > group > category) and admission filters based on its flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from sanimart.functions.text import category_code, normalize_code
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.ranges import find_best_range

# Code range of the infectious and parasitic diseases that the study targets.
FIRST_TARGET_CODE, LAST_TARGET_CODE = "A00", "B99"

# Output column -> disease table column for each hierarchy level, from category up to chapter.
LEVELS = (
    {
        "id_categoria": "id_cid",
        "co_categoria": "co_cid",
        "notifiable": "fl_notificacao_compulsoria",
    },
    {
        "id_grupo": "id_cid",
        "co_grupo": "co_cid",
        "waterborne": "fl_veiculacao_hidrica",
        "chronic": "fl_doenca_cronica",
    },
    {
        "id_capitulo": "id_cid",
        "co_capitulo": "co_cid",
        "infectious": "fl_infectocontagioso",
    },
)


def disease_hierarchy(diseases: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `id_cid10_categoria` with the requested columns from `LEVELS`.

    Parents are joined by id only, up to the highest level needed. A missing level yields nulls.
    """
    df = diseases.selectExpr(
        "id_cid AS id_cid10_categoria", "id_pai", *_alias_expressions(LEVELS[0])
    )
    for level in LEVELS[1:]:
        if not set(columns) <= set(df.columns):
            parents = diseases.selectExpr(
                "id_cid AS link", "id_pai", *_alias_expressions(level)
            )
            children = df.withColumnRenamed("id_pai", "link")
            df = children.join(broadcast_if_small(parents), "link", "left").drop("link")
    return df.select("id_cid10_categoria", *columns)


def _alias_expressions(level: dict[str, str]) -> list[str]:
    return [f"{column} AS {alias}" for alias, column in level.items()]


def with_disease(
    admissions: DataFrame, diseases: DataFrame, *columns: str
) -> DataFrame:
    """Left-join the requested columns from `LEVELS` onto the admissions."""
    hierarchy = disease_hierarchy(diseases, *columns)
    return admissions.join(broadcast_if_small(hierarchy), "id_cid10_categoria", "left")


def filter_by_disease_flag(
    admissions: DataFrame, diseases: DataFrame, flag: str
) -> DataFrame:
    """Filter admissions by a disease flag: `notifiable`, `waterborne`, `chronic` or `infectious`."""
    categories = disease_hierarchy(diseases, flag).filter(flag)
    return admissions.join(
        broadcast_if_small(categories), "id_cid10_categoria", "left_semi"
    )


def filter_by_code_range(
    admissions: DataFrame, diseases: DataFrame, first_code: str, last_code: str
) -> DataFrame:
    """Keep admissions whose category code is in the inclusive range, adding it as `co_categoria`."""
    categories = diseases.select(
        col("id_cid").alias("id_cid10_categoria"),
        category_code("co_cid").alias("co_categoria"),
    )
    categories_in_range = categories.filter(
        col("co_categoria").between(first_code, last_code)
    )
    return admissions.join(
        broadcast_if_small(categories_in_range), "id_cid10_categoria"
    )


def match_codes_to_ranges(codes: DataFrame, containers: DataFrame) -> DataFrame:
    """Map each distinct code to the `container_id` of the chapter or group whose range contains it.

    Ranges can be nested, so the highest lower bound is chosen, with ties broken by lowest id.
    """
    ranges = containers.select(
        col("id_cid").alias("container_id"),
        normalize_code("co_cid_inicio").alias("low"),
        normalize_code("co_cid_fim").alias("high"),
    )
    return find_best_range(codes, ranges, "container_id", _first_char_bucket)


def _first_char_bucket(code: Column) -> Column:
    """Bucket by the first character's code point, with all non-ASCII characters in one bucket."""
    return least(F.ascii(code), lit(128))

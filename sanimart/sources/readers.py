"""Schema-enforcing Parquet and CSV readers, and a CSV writer whose output round-trips losslessly."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit

from sanimart.model import Table

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
ROWS_PER_TEXT_FILE = 2_000_000


@dataclass(frozen=True)
class FileLayout:
    """Column mapping and format options for a publisher's files.

    `columns` maps schema column names to source column names, where they differ. The other fields
    apply to CSV only. Set `single_line` if no field contains a line break, so that Spark can split
    a large file across tasks instead of reading it in one.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    separator: str = ";"
    encoding: str = "UTF-8"
    single_line: bool = False

    def text_options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


STANDARD_LAYOUT = FileLayout()


def text_reader(
    spark: SparkSession, layout: FileLayout = STANDARD_LAYOUT
) -> DataFrameReader:
    """Return a fail-fast CSV reader that parses empty fields as null and `""` as an empty string."""
    # Spark also reads `""` as null unless `nullValue` is a sentinel that never appears in the file.
    return spark.read.options(
        **layout.text_options(),
        multiLine=not layout.single_line,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )


def write_text(df: DataFrame, folder: str, partition_by: str) -> None:
    """Write `df` as CSV to a new folder, partitioned by the `partition_by` column."""
    options = STANDARD_LAYOUT.text_options()
    writer = df.write.options(
        **options, lineSep="\n", maxRecordsPerFile=ROWS_PER_TEXT_FILE
    )
    writer.partitionBy(partition_by).csv(folder)


def read_file(
    spark: SparkSession,
    path: str,
    table: Table,
    layout: FileLayout | None = None,
    only: list[str] | None = None,
) -> DataFrame:
    """Read a file or folder with the table's schema, as CSV for `*.csv` and Parquet otherwise.

    For CSV, and for Parquet read with a layout, columns are resolved by name. A missing optional
    column gets its declared default, or null; a missing required column raises `ValueError`. Pass
    `only` to read a subset of the files in a folder.
    """
    is_csv = path.rstrip("/").endswith(".csv")
    paths = only or [path]
    if not is_csv and layout is None:
        return spark.read.schema(table.ddl).parquet(*paths)

    layout = layout or STANDARD_LAYOUT
    reader = (
        text_reader(spark, layout).format("csv")
        if is_csv
        else spark.read.format("parquet")
    )
    field_map = {layout.columns.get(f.name, f.name): f for f in table.fields}
    source_cols = reader.load(paths).columns
    missing_cols = [
        name for name, f in field_map.items() if f.required and name not in source_cols
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing_cols)}")

    types = {
        name: field_map[name].type if name in field_map else "string"
        for name in source_cols
    }
    df = reader.schema(
        ", ".join(f"`{name}` {types[name]}" for name in source_cols)
    ).load(paths)
    mapped_cols = [
        col(f"`{name}`").alias(field_map[name].name)
        for name in source_cols
        if name in field_map
    ]
    return with_declared_columns(df.select(mapped_cols), table)


def with_declared_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, adding any missing ones with their declared default or null."""
    missing_fields = (f for f in table.fields if f.name not in df.columns)
    defaults = {f.name: lit(f.default).cast(f.type) for f in missing_fields}
    return df.withColumns(defaults).select(table.columns)

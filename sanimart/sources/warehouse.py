"""The health data warehouse, and helpers that open a job's `source` and `target`."""

from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession

from sanimart import model
from sanimart.operators.joins import without
from sanimart.sources import snowflake
from sanimart.sources.files import HadoopFiles
from sanimart.sources.scratch import create_scratch_folder
from sanimart.sources.store import MANIFESTS_DIR, TableStore
from sanimart.sources.tables import SourceFolder, Tables

# Corrected admissions are staged here so small batches don't rewrite entire year partitions.
PENDING_CORRECTIONS = "corrected_admissions"


class Warehouse(TableStore, Tables):
    """A table store that exposes the declared schemas regardless of the physical layout.

    Snowflaked geography and disease dimensions are flattened, and pending corrections are merged
    into admissions on read.
    """

    def splits(self, table: model.Table) -> bool:
        """Return whether the table is a snowflaked hierarchy, stored as one table per level."""
        if table is model.MUNICIPALITIES:
            return self.has(snowflake.STATES)
        return table is model.DISEASES and self.has(
            snowflake.DISEASE_TABLES[model.CATEGORY]
        )

    def holds(self, table: model.Table) -> bool:
        return self.has(table.name) or self.splits(table)

    def parquet_of(self, table: model.Table) -> list[str] | None:
        """Return Parquet paths that can be read directly as the declared table, or None."""
        has_corrections = table is model.ADMISSIONS and self.has(PENDING_CORRECTIONS)
        return (
            None if has_corrections or self.splits(table) else self.folders(table.name)
        )

    def current(self, name: str) -> DataFrame:
        """Read the table with all its stored columns and any pending corrections applied."""
        df = self.read(name)
        if name != model.ADMISSIONS.name or not self.has(PENDING_CORRECTIONS):
            return df
        corrections = self.read(PENDING_CORRECTIONS).select(df.columns)
        return without(df, corrections.select(model.ADMISSIONS.key)).unionByName(
            corrections
        )

    def declared(self, table: model.Table) -> DataFrame:
        if table is model.MUNICIPALITIES and self.splits(table):
            return snowflake.flatten_municipalities(self)
        if table is model.DISEASES and self.splits(table):
            return snowflake.flatten_diseases(self)
        return self.current(table.name).select(table.columns)


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Open the tables in `source`, which may be a folder of source files or a warehouse."""
    if isinstance(source, Tables):
        return source
    if HadoopFiles(spark).exists(f"{source}/{MANIFESTS_DIR}"):
        return Warehouse(spark, source)
    return SourceFolder(spark, source)


def open_warehouse(
    spark: SparkSession,
    target: str | None,
    seed_source: SourceFolder | Warehouse | None = None,
) -> Warehouse:
    """Open the warehouse at `target`, or by default a temporary one scoped to this application.

    Missing stored tables are initialised from `seed_source`. Parquet files are registered in place
    rather than copied, so the cost doesn't depend on their size.
    """
    warehouse = Warehouse(
        spark, target or create_scratch_folder(spark, "warehouse").path
    )
    seed_tables = filter(seed_source.holds, model.STORED_TABLES) if seed_source else ()
    with warehouse.load() as load:
        for table in filterfalse(warehouse.holds, seed_tables):
            if paths := seed_source.parquet_of(table):
                load.attach(table.name, paths, table.schema)
            else:
                load.replace(table.name, seed_source.declared(table))
    return warehouse


def publish(df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Overwrite a table with `df` and read it back. A failed run leaves the previous version intact."""
    warehouse = open_warehouse(df.sparkSession, target)
    with warehouse.load() as load:
        load.replace(name, df)
    return warehouse.read(name)

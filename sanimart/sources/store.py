"""Parquet tables with atomic, manifest-based commits.

Spark writes every change to new folders. A load is then committed by writing one small manifest,
which lists each table's folders and each job's progress. If a run fails before the commit, the
previous manifest stays current, so no rollback is needed. Files are never overwritten or deleted.
The store assumes a single writer; a second concurrent writer fails on commit.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from datetime import UTC, datetime
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructType

from sanimart.operators.concurrency import run_concurrently
from sanimart.operators.joins import broadcast_if_small, without
from sanimart.sources.files import HadoopFiles

MANIFESTS_DIR = "_manifests"
PARTITION_COLUMN = "part"
EMPTY_MANIFEST = {"tables": {}, "progress": {}}

Transform = Callable[[DataFrame], DataFrame]


def key_counter_name(table: str) -> str:
    """Return the name of the progress entry for the table's last key. Replacing the table clears it."""
    return f"last_key:{table}"


def _referenced_folders(manifest: dict) -> set[str]:
    table_folders = (
        folder for table in manifest["tables"].values() for folder in table["folders"]
    )
    return {*table_folders, *manifest.get("exports", {}).values()}


class TableStore:
    """The committed tables under a root folder, as of the latest load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFiles(spark)
        self.root = self.files.qualified(root)
        self._listeners: list[Callable[[], None]] = []
        names = self._manifest_names()
        self._version = int(names[-1].removesuffix(".json")) if names else 0
        self._manifest = next(self._manifests(names), EMPTY_MANIFEST)

    def _manifest_names(self) -> list[str]:
        return self.files.names(f"{self.root}/{MANIFESTS_DIR}", "*.json")

    def _manifests(self, names: list[str]) -> Iterator[dict]:
        """Yield the named manifests, newest first, skipping partially written ones."""
        for name in reversed(names):
            text = self.files.read_text(f"{self.root}/{MANIFESTS_DIR}/{name}")
            if text.endswith("\n"):
                yield json.loads(text)

    @property
    def table_names(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def has(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def progress(self, job: str):
        """Return the value the job last saved with `Load.record`, or None."""
        return self._manifest["progress"].get(job)

    def export(self, name: str) -> str:
        """Return the folder of the latest committed export with this name."""
        return self._manifest["exports"][name]

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's current Parquet data."""
        if not self.has(name):
            raise KeyError(f"{self.root} has no table {name}")
        return list(self._manifest["tables"][name]["folders"])

    def read(self, name: str, folders: list[str] | None = None) -> DataFrame:
        """Read the table, or only the given `folders`. Later loads don't affect the result."""
        paths = self.folders(name) if folders is None else folders
        return self.spark.read.schema(self._manifest["tables"][name]["schema"]).parquet(
            *paths
        )

    def unseen(self, name: str, df: DataFrame, *key_columns: str) -> DataFrame:
        """Return the rows of `df` whose key is not in the table yet."""
        return (
            without(df, self.read(name).select(*key_columns)) if self.has(name) else df
        )

    def read_parts(self, name: str, partition_values: Collection) -> DataFrame:
        """Read only the table's partitions with the given values."""
        suffixes = tuple(f"/{PARTITION_COLUMN}={value}" for value in partition_values)
        return self.read(
            name, [folder for folder in self.folders(name) if folder.endswith(suffixes)]
        )

    def located(self, name: str) -> DataFrame:
        """Read the table with each row's file path in a `_file` column."""
        return self.read(name).withColumn("_file", col("_metadata.file_path"))

    def folders_holding(self, name: str, df: DataFrame) -> list[str]:
        """Return the table's folders that contain any row of `df`, which must come from `located`."""
        one_file_per_folder = (
            df.select("_file")
            .distinct()
            .groupBy(regexp_replace("_file", "/[^/]*$", ""))
            .agg(F.min("_file").alias("file"))
        )
        files = [
            f"{self.files.from_uri(row.file)}/" for row in one_file_per_folder.collect()
        ]
        return [
            folder
            for folder in self.folders(name)
            if any(file.startswith(f"{folder}/") for file in files)
        ]

    def superseded_folders(self) -> list[str]:
        """List previously committed folders under the root that no table or export still references.

        Nothing is deleted. The owner can remove them once no reader is using them.
        """
        manifests = self._manifests(self._manifest_names())
        unused = set().union(
            *map(_referenced_folders, manifests)
        ) - _referenced_folders(self._manifest)
        return sorted(folder for folder in unused if folder.startswith(f"{self.root}/"))

    def after_each_load(self, listener: Callable[[], None]) -> None:
        self._listeners.append(listener)

    @contextmanager
    def load(self, afresh: bool = False) -> Iterator["Load"]:
        """Stage changes and commit them atomically, unless the block or a write fails.

        With `afresh`, start from an empty manifest, so the store contains only what this load wrote.
        """
        load = Load(self, deepcopy(EMPTY_MANIFEST if afresh else self._manifest))
        yield load
        manifest = load.write()
        if manifest == self._manifest:
            return
        # The trailing newline distinguishes a complete manifest from one truncated by a crash.
        path = f"{self.root}/{MANIFESTS_DIR}/{self._version + 1:010d}.json"
        self.files.create_text(path, json.dumps(manifest) + "\n")
        self._version, self._manifest = self._version + 1, manifest
        for listener in self._listeners:
            listener()


class Load:
    """A transaction over any number of tables. Multiple threads may stage changes concurrently.

    Methods that take `partition` write their rows to one folder per value of that expression.
    """

    def __init__(self, store: TableStore, manifest: dict):
        self.store = store
        self.started_at = datetime.now(UTC).replace(tzinfo=None)
        self._manifest = manifest
        self._tables = manifest["tables"]
        self._unwritten: dict[str, tuple[DataFrame, Column | None]] = {}
        self._appending = Lock()

    def has(self, name: str) -> bool:
        """Return whether the table exists, taking staged changes into account."""
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read the table, including the changes staged so far."""
        table = self._tables[name]
        df = self.store.spark.read.schema(table["schema"]).parquet(*table["folders"])
        return df.union(self._unwritten[name][0]) if name in self._unwritten else df

    def progress(self, job: str):
        return self._manifest["progress"].get(job)

    def record(self, job: str, progress) -> None:
        """Save a small JSON value that is committed atomically with this load's data."""
        self._manifest["progress"][job] = progress

    def export_folder(self, name: str) -> str:
        """Allocate a folder for non-table files, superseding the previous export with this name."""
        folder = self.new_folder(name)
        self._manifest.setdefault("exports", {})[name] = folder
        return folder

    def attach(self, name: str, folders: list[str], schema: StructType) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        self._tables[name] = {"schema": schema.toNullable().toDDL(), "folders": folders}

    def drop(self, name: str) -> None:
        """Remove the table from the manifest without deleting its files."""
        self._tables.pop(name, None)
        self._unwritten.pop(name, None)
        self._manifest["progress"].pop(key_counter_name(name), None)

    def replace(
        self, name: str, df: DataFrame, partition: Column | None = None
    ) -> None:
        self.drop(name)
        self.append(name, df, partition)

    def append(self, name: str, df: DataFrame, partition: Column | None = None) -> None:
        """Append rows, matching columns by name. The first append defines the table's schema."""
        if partition is not None:
            # Rebalance so that every task doesn't write a small file to every partition.
            rebalanced = df.withColumn(PARTITION_COLUMN, partition).hint(
                "rebalance", PARTITION_COLUMN
            )
            df = rebalanced.drop(PARTITION_COLUMN)
        self._add(name, df, partition)

    def append_now(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows like `append`, but write them immediately and read them back.

        Downstream steps can then scan just these rows instead of recomputing them from the source.
        """
        with self._appending:
            if not self.has(name):
                self.attach(name, [], df.schema)
        schema = StructType.fromDDL(self._tables[name]["schema"])
        folders = self.write_folders(name, df.to(schema), None)
        self._tables[name]["folders"].extend(folders)
        return self.store.spark.read.schema(schema).parquet(*folders)

    def _add(self, name: str, df: DataFrame, partition: Column | None) -> None:
        with self._appending:
            if self.has(name):
                df = df.to(StructType.fromDDL(self._tables[name]["schema"]))
            else:
                self.attach(name, [], df.schema)
            if name in self._unwritten:
                df = self._unwritten[name][0].union(df)
            self._unwritten[name] = df, partition

    def rewrite(
        self,
        name: str,
        affected: Transform,
        change: Transform,
        partition: Column | None = None,
    ) -> None:
        """Apply `change` to the committed folders that contain a row selected by `affected`."""
        if self.store.has(name):
            affected_folders = self.store.folders_holding(
                name, affected(self.store.located(name))
            )
            self.rewrite_folders(name, affected_folders, change, partition)

    def rewrite_folders(
        self,
        name: str,
        folders: list[str],
        change: Transform,
        partition: Column | None = None,
    ) -> None:
        """Rewrite the given committed folders by applying `change` to their rows."""
        for folder in folders:
            self._tables[name]["folders"].remove(folder)
        if folders:
            self._add(name, change(self.store.read(name, folders)), partition)

    def drop_rows(
        self, name: str, keys: DataFrame, partition: Column | None = None
    ) -> None:
        """Delete the committed rows that match `keys`."""
        self.rewrite(
            name,
            affected=lambda df: df.join(
                broadcast_if_small(keys), keys.columns, "left_semi"
            ),
            change=lambda df: without(df, keys),
            partition=partition,
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: list[str],
        partition: Column | None = None,
    ) -> None:
        """Insert rows, replacing any committed rows with the same non-null key."""
        self.drop_rows(name, df.select(key_columns), partition)
        self.append(name, df, partition)

    def new_folder(self, name: str) -> str:
        return f"{self.store.root}/{name}/{uuid.uuid4().hex}"

    def write_folders(
        self, name: str, df: DataFrame, partition: Column | None
    ) -> list[str]:
        """Write the rows immediately to new folders, without adding those to the manifest."""
        folder = self.new_folder(name)
        if partition is None:
            df.write.parquet(folder)
            return [folder]
        # Sort by the key (the first column) so lookups can use Parquet statistics for data skipping.
        sorted_df = df.withColumn(PARTITION_COLUMN, partition).sortWithinPartitions(
            PARTITION_COLUMN, df[0]
        )
        sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(folder)
        return [
            f"{folder}/{part}"
            for part in self.store.files.names(folder, f"{PARTITION_COLUMN}=*")
        ]

    def write(self) -> dict:
        """Run the staged writes and return the manifest to commit."""
        writes = (
            partial(self.write_folders, name, *staged)
            for name, staged in self._unwritten.items()
        )
        for name, folders in zip(
            self._unwritten, run_concurrently(*writes), strict=True
        ):
            self._tables[name]["folders"] += folders
        return self._manifest

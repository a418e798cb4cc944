"""Read tables as file streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit, split
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sanimart.model import FEEDS, Table
from sanimart.operators.joins import without
from sanimart.operators.reshaping import union_all
from sanimart.sources.readers import read_file
from sanimart.sources.scratch import discarding_scratch, materialize
from sanimart.sources.store import Load
from sanimart.sources.tables import SourceFolder
from sanimart.sources.warehouse import PENDING_CORRECTIONS, Warehouse

DEFAULT_BATCHES = 3
DEFAULT_BATCH_BYTES = 64 * 1024**3
FILE_VERSION_COLUMNS = ("path", "length", "modificationTime")
# By default, Spark ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"
MAX_STATE_PARTITIONS = 200
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

BatchHandler = Callable[[Warehouse, DataFrame], None]

_query_start_lock = Lock()


def _start_with_capped_state_partitions(
    writer: DataStreamWriter, spark: SparkSession
) -> StreamingQuery:
    """Start a query with capped shuffle partitions, as its state is only a few thousand rows.

    A query keeps one state store per shuffle partition, fixed at start, and adaptive execution cannot
    coalesce them. A setting tuned for large tables would checkpoint thousands of empty stores.
    """
    with _query_start_lock:
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING,
            min(int(original_partitions), cores, MAX_STATE_PARTITIONS),
        )
        try:
            return writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)


class BatchSize(NamedTuple):
    """Micro-batch size limits: at most `most_bytes`, and at most 1/`fewest` of the feed."""

    fewest: int = DEFAULT_BATCHES
    most_bytes: int = DEFAULT_BATCH_BYTES


class StreamJob:
    """A streaming job whose offsets and state are stored in the warehouse under the job's name."""

    def __init__(
        self,
        name: str,
        feeds: SourceFolder | Warehouse,
        warehouse: Warehouse,
        size: BatchSize,
    ):
        self.name = name
        self.feeds = feeds
        self.warehouse = warehouse
        self._size = size
        self._taken = f"{name}_files"
        self._restarts = f"{name}_restarts"

    @property
    def _run(self) -> str:
        """The run ID used to name the checkpoint and the inbox. It changes when the job is reset."""
        restarts = self.warehouse.progress(self._restarts)
        return f"{self.name}_{restarts}" if restarts else self.name

    @property
    def _checkpoint(self) -> str:
        return f"{self.warehouse.root}/_streams/{self._run}"

    @property
    def _inbox(self) -> str:
        return f"{self._run}_inbox"

    def arrivals(self, table: Table, columns: Sequence[str] = ()) -> DataFrame:
        """Read the table as a stream that later runs resume from the checkpoint.

        A folder of Parquet files is streamed in place. For any other source (a single file, delimited
        text or a warehouse), new rows are copied to a staging table, the inbox, in batch-sized files.
        The path, size and modification time of each ingested file are recorded. If processed rows may
        have changed, the job reprocesses everything; loads then skip what is already in their ledgers.
        """
        spark = self.warehouse.spark
        files = self.warehouse.files
        df = self.feeds.declared(table).select(*(columns or table.columns))
        paths = (
            self.feeds.parquet_of(table)
            if isinstance(self.feeds, SourceFolder)
            else None
        )
        folder = next(filter(files.is_folder, paths or ()), None)
        self._take_new_files(table, df, in_place=folder is not None)

        folders = [folder] if folder else self.warehouse.folders(self._inbox)
        bytes_per_batch = self._batch_bytes(sum(map(files.size, folders)))
        reader = spark.readStream.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE
        )
        if folder:
            return reader.schema(df.schema).parquet(folder)
        # An interrupted run can leave uncommitted folders in the inbox, so filter them out.
        committed_names = [path.rpartition("/")[2] for path in folders]
        folder_name = element_at(split("_metadata.file_path", "/"), -2)
        inbox = reader.schema(df.schema).parquet(
            f"{self.warehouse.root}/{self._inbox}/*"
        )
        return inbox.filter(folder_name.isin(committed_names))

    def _batch_bytes(self, total_bytes: int) -> int:
        return min(total_bytes // self._size.fewest + 1, self._size.most_bytes)

    def _listing(self, table: Table) -> DataFrame:
        """List the table's source files, with an `amends` flag on those that contain corrections."""
        if isinstance(self.feeds, SourceFolder):
            paths, correction_paths = [self.feeds.path(table.name)], []
        else:
            paths = self.feeds.folders(table.name)
            has_corrections = self.feeds.has(PENDING_CORRECTIONS)
            correction_paths = (
                self.feeds.folders(PENDING_CORRECTIONS) if has_corrections else []
            )
        reader = self.warehouse.spark.read.format("binaryFile")
        return union_all(
            reader.load(path_group).select(
                *FILE_VERSION_COLUMNS, lit(is_correction).alias("amends")
            )
            for path_group, is_correction in ((paths, False), (correction_paths, True))
        )

    @discarding_scratch()
    def _take_new_files(self, table: Table, df: DataFrame, in_place: bool) -> None:
        warehouse = self.warehouse
        current_files = materialize(self._listing(table))
        new_files = warehouse.unseen(self._taken, current_files, *FILE_VERSION_COLUMNS)
        is_rewritten = False
        if warehouse.has(self._taken):
            stale_files = without(
                warehouse.read(self._taken), current_files.select(*FILE_VERSION_COLUMNS)
            )
            is_rewritten = not stale_files.join(
                current_files, "path", "left_semi"
            ).isEmpty()
            # Feed rows are immutable, and old feed files may be purged. Rows of a stored table
            # may be corrected or archived, and running totals cannot retract them.
            if table in FEEDS:
                needs_reset = is_rewritten and in_place
            else:
                needs_reset = not stale_files.unionByName(
                    new_files.filter("amends")
                ).isEmpty()
            if needs_reset:
                self._start_over()
                new_files, is_rewritten = current_files, False
            elif new_files.isEmpty():
                return

        with warehouse.load() as load:
            if not in_place:
                if warehouse.has(self._taken):
                    df = self._rows_in(table, new_files).select(df.columns)
                if is_rewritten:
                    df = materialize(warehouse.unseen(self._inbox, df, table.key))
                self._copy_to_inbox(
                    load, df, new_files.agg(F.sum("length")).first()[0] or 0
                )
            load.replace(self._taken, current_files)

    def _rows_in(self, table: Table, files: DataFrame) -> DataFrame:
        paths = [file.path for file in files.select("path").collect()]
        source = (
            self.feeds.path(table.name)
            if isinstance(self.feeds, SourceFolder)
            else paths[0]
        )
        return read_file(self.warehouse.spark, source, table, only=paths)

    def _copy_to_inbox(self, load: Load, df: DataFrame, size: int) -> None:
        num_files = max(self._size.fewest, math.ceil(size / self._size.most_bytes))
        folder = load.new_folder(self._inbox)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            folder
        )
        existing_folders = (
            self.warehouse.folders(self._inbox) if load.has(self._inbox) else []
        )
        load.attach(self._inbox, [*existing_folders, folder], df.schema)

    def _start_over(self) -> None:
        with self.warehouse.load() as load:
            load.drop(self._inbox)
            load.drop(self._taken)
            load.record(self._restarts, (load.progress(self._restarts) or 0) + 1)

    def catch_up(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Process each pending micro-batch with `handler`, which must be idempotent.

        If no file has ever arrived, the handler is called with an empty batch so it creates its tables.
        """

        @discarding_scratch()
        def handle_batch(batch: DataFrame, _batch_id: int) -> None:
            handler(self.warehouse, batch)

        spark = self.warehouse.spark
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(availableNow=True)
        )
        query = (
            writer.start()
            if output_mode == "append"
            else _start_with_capped_state_partitions(writer, spark)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.warehouse.files.names(f"{self._checkpoint}/commits"):
            handler(self.warehouse, spark.createDataFrame([], stream.schema))

    def keep_current(
        self, aggregate: DataFrame, key: list[str] | None = None
    ) -> DataFrame:
        """Write a streaming aggregate to the job's table after each batch, and return the final table.

        With a `key`, only the rows changed by a batch are upserted; otherwise the table is overwritten.
        """

        def publish_batch(warehouse: Warehouse, batch: DataFrame) -> None:
            with warehouse.load() as load:
                if key and warehouse.progress(self.name) == self._run:
                    load.upsert(self.name, materialize(batch), key)
                else:
                    load.replace(self.name, batch)
                    load.record(self.name, self._run)

        self.catch_up(aggregate, publish_batch, "update" if key else "complete")
        return self.warehouse.read(self.name)

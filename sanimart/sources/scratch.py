"""Intermediate tables materialized to shared storage, where they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from sanimart.sources.files import HadoopFiles, TemporaryFolder

_pending_cleanup: ContextVar[list[TemporaryFolder]] = ContextVar("to_discard")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-process session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty folder under the checkpoint directory, deleted when the application exits."""
    return HadoopFiles(spark).temporary_folder(
        get_checkpoint_dir(spark), f"sanimart-{purpose}"
    )


def _write_to_scratch(df: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.parquet(f"{folder.path}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder.path}/rows"), folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    This truncates lineage, enables column pruning and gives downstream joins accurate size statistics.
    """
    df, folder = _write_to_scratch(df)
    _pending_cleanup.get([]).append(folder)
    return df


class IterationState:
    """Checkpoint the state of an iterative algorithm, retaining only the latest iteration."""

    def __init__(self):
        self._latest: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which must not be read again."""
        df, folder = _write_to_scratch(df)
        _pending_cleanup.get([]).append(folder)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return df


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """Delete the tables materialized in the block on exit, so they don't accumulate across batches.

    DataFrames used after the block must not depend on those tables.
    """
    folders: list[TemporaryFolder] = []
    token = _pending_cleanup.set(folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in folders:
            folder.discard()


def materialized(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        with discarding_scratch():
            df, folder = _write_to_scratch(function(*args, **kwargs))
        _pending_cleanup.get([]).append(folder)
        return df

    return wrapper

"""Access to the model's tables by name, independent of how they are stored."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from sanimart import model
from sanimart.sources.files import HadoopFiles
from sanimart.sources.readers import FileLayout, read_file


class Tables(ABC):
    """Read interface for the nine stored tables, with the schemas declared in `sanimart.model`."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    def declared(self, table: model.Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.read(table.name)

    @property
    def admissions(self) -> DataFrame:
        return self.declared(model.ADMISSIONS)

    @property
    def patients(self) -> DataFrame:
        return self.declared(model.PATIENTS)

    @property
    def snapshots(self) -> DataFrame:
        return self.declared(model.SNAPSHOTS)

    @property
    def investments(self) -> DataFrame:
        return self.declared(model.INVESTMENTS)

    @property
    def municipalities(self) -> DataFrame:
        return self.declared(model.MUNICIPALITIES)

    @property
    def diseases(self) -> DataFrame:
        return self.declared(model.DISEASES)

    @property
    def bands(self) -> DataFrame:
        return self.declared(model.BANDS)

    @property
    def outcomes(self) -> DataFrame:
        return self.declared(model.OUTCOMES)

    @property
    def facilities(self) -> DataFrame:
        return self.declared(model.FACILITIES)


class SourceFolder(Tables):
    """A folder that stores each table or feed as `<name>.parquet` or `<name>.csv`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = HadoopFiles(spark)
        self._folder = self._files.qualified(folder)
        self._listed: dict[str, DataFrame] = {}

    def find(self, name: str) -> str | None:
        """Return the path of the table's file or folder, or None if it doesn't exist."""
        paths = (f"{self._folder}/{name}.{suffix}" for suffix in ("parquet", "csv"))
        return next(filter(self._files.exists, paths), None)

    def holds(self, table: model.Table) -> bool:
        return self.find(table.name) is not None

    def parquet_of(self, table: model.Table) -> list[str] | None:
        """Return Parquet paths that can be read directly as the declared table, or None."""
        path = self.path(table.name)
        return [path] if path.endswith(".parquet") else None

    def path(self, name: str) -> str:
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(
                f"{self._folder} has neither {name}.parquet nor {name}.csv"
            )
        return path

    def read(self, name: str, layout: FileLayout | None = None) -> DataFrame:
        if layout is not None:
            return read_file(self.spark, self.path(name), model.TABLES[name], layout)
        if name not in self._listed:
            self._listed[name] = read_file(
                self.spark, self.path(name), model.TABLES[name]
            )
        return self._listed[name]

    @property
    def events(self) -> DataFrame:
        return self.declared(model.EVENTS)

    @property
    def extract(self) -> DataFrame:
        return self.declared(model.EXTRACT)

    @property
    def figures(self) -> DataFrame:
        return self.declared(model.INDICATOR_EXTRACT)

"""Read a folder of input tables, each a Parquet file or folder named `<table>.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from earshot import schemas
from earshot.cluster.storage import Folder
from earshot.sources.starter_vocabulary import starter_categories, starter_lexicon

_STARTER_TABLES = {"lexicon": starter_lexicon, "call_categories": starter_categories}


class SourceError(ValueError):
    """An input table is missing or does not match its declared schema."""


class Dataset:
    """Reads input tables with their declared schemas, in batch or streaming mode.

    With `starter_vocabulary`, a missing lexicon or category table falls back to English defaults.
    """

    def __init__(
        self, spark: SparkSession, folder: str, starter_vocabulary: bool = False
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._stand_ins = _STARTER_TABLES if starter_vocabulary else {}

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return self._location(name).exists()

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        if self.has(name):
            return self.spark.read.schema(schemas.TABLES[name]).parquet(
                self._location(name).path
            )
        if name in self._stand_ins:
            return self._stand_ins[name](self.spark)
        hint = (
            " Add it, or choose the starter vocabulary."
            if name in _STARTER_TABLES
            else ""
        )
        raise SourceError(f"There is no table {name} in {self.folder.path}.{hint}")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing files, followed by new files as they arrive."""
        reader = build_file_stream_reader(self.spark, files_per_batch).schema(
            schemas.TABLES[name]
        )
        location = self._location(name)
        if location.is_file():
            # File streams require a folder or a glob, so match a single file with a glob.
            return reader.parquet(self.folder.pattern("{" + location.name + "}"))
        return reader.parquet(location.path)

    def as_written(self, name: str) -> DataFrame | None:
        """Read a table with the schema inferred from its files, or return None if it is missing."""
        if self.has(name):
            return self.spark.read.parquet(self._location(name).path)
        return self.table(name) if name in self._stand_ins else None

    def _location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader for files of any age. By default Spark skips files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def validate_sources(tables: Mapping[str, DataFrame | None]) -> None:
    """Raise `SourceError` unless each named table exists with its declared columns and types."""
    errors = []
    for name, df in tables.items():
        if df is None:
            errors.append(f"table {name} is missing")
            continue
        dtypes = dict(df.dtypes)
        for field in schemas.TABLES[name]:
            expected = field.dataType.simpleString()
            actual = dtypes.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SourceError("; ".join(errors))

"""Path helpers for any Spark-supported file system, and scratch storage shared by the cluster."""

import tempfile
import uuid
from contextvars import ContextVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# Writer option that makes Spark add a `_SUCCESS` marker file when a write completes.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return "".join(f"\\{c}" if c in _GLOB_CHARACTERS else c for c in path)


class Folder:
    """A path on the local file system, HDFS or an object store, depending on its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toString()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI for Python code that opens the path inside a task."""
        return quote(self.uri().replace("s3a://", "s3://", 1), safe=":/@")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve(self.path)
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        fs, path = self._resolve(self.path)
        return fs.isFile(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve(self.path)
        fs.mkdirs(path)

    def pattern(self, pattern: str) -> str:
        """Build a glob pattern under this folder, escaping the folder's own path."""
        return f"{escape_glob(self.path)}/{pattern}"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the pattern, relative to this folder."""
        fs, path = self._resolve(self.pattern(pattern))
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def _resolve(self, location: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created and owned by this instance. Only managed folders support deletion."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, (parent / name).path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._resolve(self.path)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        fs, path = self._resolve(self.path)
        fs.deleteOnExit(path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a scratch folder that is shared by all executors and deleted on application exit."""
    folder = ManagedFolder(
        Folder(spark, _shared_root(spark)), f"earshot-{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder


class ScratchScope:
    """Context manager that deletes the data materialized within it on exit."""

    def __enter__(self) -> "ScratchScope":
        self.folders: list[ManagedFolder] = []
        self._outer = _CURRENT_SCOPE.get()
        _CURRENT_SCOPE.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _CURRENT_SCOPE.set(self._outer)
        for folder in self.folders:
            folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the outer scope so that it outlives this one."""
        return _materialize_in_scope(df, self._outer)


_CURRENT_SCOPE: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back.

    Unlike caching, this survives executor loss and gives Spark accurate size statistics. The
    files are deleted when the enclosing `ScratchScope` exits, or on application exit without one.
    """
    return _materialize_in_scope(df, _CURRENT_SCOPE.get())


def _materialize_in_scope(df: DataFrame, scope: ScratchScope | None) -> DataFrame:
    folder = create_scratch_folder(df.sparkSession, "rows")
    if scope is not None:
        scope.folders.append(folder)
    path = (folder / "data").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")

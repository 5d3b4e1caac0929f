"""Fault-tolerant table storage backed by plain Parquet folders.

Every write goes to a new numbered folder, `<root>/<namespace>/<table>/<number>-<kind>`, and is
committed only once Spark writes its `_SUCCESS` marker. A table consists of its latest snapshot
plus all subsequent batches. A job can therefore read the table it overwrites, readers never see
partial writes, and an interrupted job can be rerun. Each table supports one writer at a time.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from earshot.cluster.joins import skew_aware_join, quoted, union_all
from earshot.cluster.membership import bloom_filter_predicate
from earshot.cluster.sizes import fits_broadcast
from earshot.cluster.storage import (
    SUCCESS_MARKER_OPTIONS,
    Folder,
    ManagedFolder,
    create_scratch_folder,
)
from earshot.sources.csv_files import write_csv

RAW_CALLS = "raw.call_transcripts"
RAW_CUSTOMERS = "raw.customers"
RAW_PURCHASES = "raw.purchases"
LOAD_HISTORY = "raw.load_history"
LABELLED_CALLS = "analytics.labelled_calls"
ENRICHED_CALLS = "analytics.enriched_calls"
CUSTOMER_INSIGHTS = "analytics.customer_insights"

_TABLE_NAME_PATTERN = re.compile(r"([a-z]\w*)\.([a-z]\w*)")
_PART_NAME_PATTERN = re.compile(r"(\d+)-(?:snapshot|batch-(\w+)(?:-by-(\w+))?)")
_TOMBSTONE_FIELD = StructField("_removed", BooleanType())

# Folders written by this run, keyed by path. Only these are eligible for deletion.
_WRITTEN_FOLDERS: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class _Part:
    """A committed write: a snapshot, or a batch that may replace earlier rows by `key`."""

    path: str
    number: int
    batch: str | None
    key: str | None


class Warehouse:
    """Manage the tables, models and stream checkpoints under one root folder.

    With a `catalog_prefix`, each namespace is also registered in the session catalog as the
    database `<prefix><namespace>`, with a view of each table's current rows. A table that has
    accumulated `max_batches` batches is compacted into a new snapshot before another is added.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_prefix: str | None = None,
        max_batches: int = 100,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self._catalog_prefix = catalog_prefix
        self._max_batches = max_batches
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def at(cls, spark: SparkSession, target: "Target") -> "Warehouse":
        """Return the warehouse at `target`, defaulting to a new one in shared scratch space."""
        if isinstance(target, Warehouse):
            return target
        return cls(spark, target or create_scratch_folder(spark, "warehouse").path)

    def in_catalog(self, prefix: str) -> "Warehouse":
        """Return this warehouse with catalog views enabled, using `prefix` if none is set."""
        if self._catalog_prefix is not None:
            return self
        return Warehouse(self.spark, self.root.path, prefix, self._max_batches)

    def sql_name(self, table: str) -> str:
        """Return the qualified name of the table's catalog view."""
        if self._catalog_prefix is None:
            raise LookupError(
                f"The warehouse at {self.root.path} has no views in the catalog."
            )
        return self._catalog_prefix + table

    def publish(self, table: str) -> None:
        """Create or replace the view of the table's current rows, if catalog views are enabled."""
        if self._catalog_prefix is not None:
            self.create_namespace(table.partition(".")[0])
            parts = _get_parts_since_snapshot(self._parts(table))
            uri_parts = [
                replace(part, path=Folder(self.spark, part.path).uri())
                for part in parts
            ]
            query = _build_current_rows_sql(
                uri_parts, [self._layout(part.path) for part in parts]
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(table)} AS {query}")

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist."""
        folder = self.root / namespace
        folder.create()
        if self._catalog_prefix is not None:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
                {"name": self._catalog_prefix + namespace, "path": folder.uri()},
            )

    def has(self, table: str) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._parts(table))

    def read(self, table: str, default: DataFrame | None = None) -> DataFrame:
        """Return the current rows of `<namespace>.<table>`, or `default` if it does not exist."""
        parts = _get_parts_since_snapshot(self._parts(table))
        if not parts:
            if default is None:
                raise LookupError(
                    f"The warehouse at {self.root.path} has no table {table}."
                )
            return default
        schema = self._schema(parts[0].path)
        if any(part.key for part in parts[1:]):
            return self._reconciled(parts, schema)
        return self._rows(
            [part.path for part in parts], schema, keyed=bool(parts[0].key)
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        snapshot = self._write(table, "snapshot", df)
        self.publish(table)
        self._retire(table)
        return self.spark.read.schema(df.schema).parquet(snapshot.path)

    def append(self, table: str, batch_name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the stored batch. Idempotent per `batch_name`."""
        return self._add(table, batch_name, df, key=None)

    def upsert(
        self,
        table: str,
        batch_name: str,
        df: DataFrame,
        key: str,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Like `append`, but supersede existing rows whose `key` is in `df` or `removed`.

        Only the changes are written. They are merged with the existing rows on read.
        """
        if removed is not None:
            df = union_all(
                [df, removed.select(key, lit(True).alias(_TOMBSTONE_FIELD.name))]
            )
        return self._add(table, batch_name, df, key)

    def compact(self, table: str) -> DataFrame:
        """Compact the table's batches into a single snapshot."""
        return self.replace(table, self.read(table))

    def export_csv(
        self, name: str, df: DataFrame, columns: Sequence[str] | None = None
    ) -> str:
        """Replace the named CSV export with a new snapshot and return its folder path."""
        write_csv(df, self._new_part(f"exports.{name}", "snapshot").path, columns)
        self._retire(f"exports.{name}", versions=1)
        return self.export_path(name)

    def export_path(self, name: str) -> str:
        """Return the folder path of the latest committed CSV export with this name."""
        parts = self._parts(f"exports.{name}")
        if not parts:
            raise LookupError(
                f"The warehouse at {self.root.path} has no export {name}."
            )
        return parts[-1].path

    def superseded(self, table: str) -> list[str]:
        """List the table's obsolete folders: old versions and uncommitted writes."""
        folder = self._folder(table)
        current_paths = {
            part.path for part in _get_parts_since_snapshot(self._parts(table))
        }
        paths = (
            (folder / name).path
            for name in folder.glob("*")
            if _PART_NAME_PATTERN.fullmatch(name)
        )
        return [path for path in paths if path not in current_paths]

    def checkpoint(self, stream_name: str) -> Folder:
        """Return the checkpoint folder of a stream that writes to this warehouse."""
        return self.root / "checkpoints" / stream_name

    def new_model_path(self, model: str) -> str:
        """Return an unused folder path for the next version of a trained model."""
        folder = self.root / "models" / model
        return (folder / _get_next_part_number(folder)).path

    def model_path(self, model: str) -> str:
        """Return the folder path of the latest version of a trained model."""
        folder = self.root / "models" / model
        versions = folder.glob("[0-9]*")
        if not versions:
            raise LookupError(
                f"The warehouse at {self.root.path} has no model {model}."
            )
        return (folder / versions[-1]).path

    def _folder(self, table: str) -> Folder:
        match = _TABLE_NAME_PATTERN.fullmatch(table)
        if not match:
            raise ValueError(f"Expected a name like raw.customers, not {table!r}.")
        return self.root / match[1] / match[2]

    def _parts(self, table: str) -> list[_Part]:
        folder = self._folder(table)
        matches = (
            _PART_NAME_PATTERN.fullmatch(marker.split("/")[0])
            for marker in folder.glob("*/_SUCCESS")
        )
        return [
            _Part((folder / m[0]).path, int(m[1]), m[2], m[3]) for m in matches if m
        ]

    def _layout(self, path: str) -> StructType:
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self._schemas[path]

    def _schema(self, path: str) -> StructType:
        return StructType(
            [
                field
                for field in self._layout(path)
                if field.name != _TOMBSTONE_FIELD.name
            ]
        )

    def _rows(self, paths: list[str], schema: StructType, keyed: bool) -> DataFrame:
        if not keyed:
            return self.spark.read.schema(schema).parquet(*paths)
        stored_df = self.spark.read.schema(
            StructType([*schema, _TOMBSTONE_FIELD])
        ).parquet(*paths)
        return stored_df.where(col(_TOMBSTONE_FIELD.name).isNull()).drop(
            _TOMBSTONE_FIELD.name
        )

    def _add(
        self, table: str, batch_name: str, df: DataFrame, key: str | None
    ) -> DataFrame:
        if not re.fullmatch(r"\w+", batch_name):
            raise ValueError(
                f"A batch name takes letters, digits and underscores, not {batch_name!r}."
            )
        parts = self._parts(table)
        path = next((part.path for part in parts if part.batch == batch_name), None)
        if path is None:
            if len(_get_parts_since_snapshot(parts)) > self._max_batches:
                self.compact(table)
            kind = f"batch-{batch_name}-by-{key}" if key else f"batch-{batch_name}"
            path = self._write(table, kind, df).path
        self.publish(table)
        return self._rows([path], self._schema(path), keyed=bool(key))

    def _new_part(self, table: str, kind: str) -> Folder:
        folder = self._folder(table)
        self.create_namespace(table.partition(".")[0])
        part = ManagedFolder(folder, f"{_get_next_part_number(folder)}-{kind}")
        _WRITTEN_FOLDERS[part.path] = part
        return part

    def _write(self, table: str, kind: str, df: DataFrame) -> Folder:
        part = self._new_part(table, kind)
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(part.path, mode="append")
        self._schemas[part.path] = df.schema
        return part

    def _retire(self, table: str, versions: int = 2) -> None:
        """Delete old versions written by this run. By default, retain one for active readers."""
        parts = self._parts(table)
        snapshot_indices = [
            index for index, part in enumerate(parts) if part.batch is None
        ]
        first_retained = (
            snapshot_indices[-versions] if len(snapshot_indices) >= versions else 0
        )
        for part in parts[:first_retained]:
            if part.path in _WRITTEN_FOLDERS:
                _WRITTEN_FOLDERS.pop(part.path).remove()
                self._schemas.pop(part.path, None)

    def _reconciled(self, parts: list[_Part], schema: StructType) -> DataFrame:
        """Merge the parts, dropping tombstones and rows whose key appears in a later upsert.

        If the keys are too large to broadcast, a Bloom filter limits the shuffle to rows that may
        have been superseded.
        """
        folder_expr = "substring_index(_metadata.file_path, '/', -2)"
        part_number = expr(f"bigint(substring_index({folder_expr}, '-', 1))")
        reader = self.spark.read.schema(StructType([*schema, _TOMBSTONE_FIELD]))

        def read_parts(selected_parts: Iterable[_Part]) -> DataFrame:
            return reader.parquet(*(part.path for part in selected_parts)).withColumn(
                "_part", part_number
            )

        df = read_parts(parts).where(col(_TOMBSTONE_FIELD.name).isNull())
        keys = sorted({part.key for part in parts[1:] if part.key})
        upserts = {
            key: read_parts(part for part in parts[1:] if part.key == key)
            for key in keys
        }
        # Wrap keys in a struct for a null-safe join: null struct fields compare as equal.
        latest_versions = {
            key: upsert_df.groupBy(struct(key).alias("_key")).agg(
                F.max("_part").alias("_newest")
            )
            for key, upsert_df in upserts.items()
        }
        unaffected_dfs = []
        if not all(map(fits_broadcast, latest_versions.values())):
            might_match = reduce(
                or_,
                (bloom_filter_predicate(df, upserts[key].select(key)) for key in keys),
            )
            maybe_superseded = might_match & (
                col("_part") < max(part.number for part in parts if part.key)
            )
            df, unaffected_dfs = df.where(maybe_superseded), [
                df.where(~maybe_superseded)
            ]
        for key in keys:
            df = skew_aware_join(
                df.withColumn("_key", struct(key)), latest_versions[key], "_key"
            )
            df = df.where("_newest IS NULL OR _part >= _newest").drop("_newest")
        return union_all(
            subset_df.select(*schema.names) for subset_df in (*unaffected_dfs, df)
        )


Target = str | Warehouse | None


def _get_parts_since_snapshot(parts: list[_Part]) -> list[_Part]:
    snapshot_indices = [index for index, part in enumerate(parts) if part.batch is None]
    return parts[snapshot_indices[-1] :] if snapshot_indices else parts


def _build_current_rows_sql(parts: list[_Part], schemas: list[StructType]) -> str:
    """Build a SQL query equivalent to `Warehouse.read` that can run in any session."""
    column_names = [name for name in schemas[0].names if name != _TOMBSTONE_FIELD.name]

    def build_select(part: _Part, schema: StructType) -> str:
        select_exprs = (
            quoted(name) if name in schema.names else f"NULL AS {quoted(name)}"
            for name in (*column_names, _TOMBSTONE_FIELD.name)
        )
        source = f"parquet.{quoted(part.path)}"
        return f"SELECT {', '.join(select_exprs)}, {part.number} AS _part FROM {source}"

    union_sql = " UNION ALL ".join(map(build_select, parts, schemas))
    conditions = [f"{_TOMBSTONE_FIELD.name} IS NULL"]
    for key in sorted({part.key for part in parts[1:] if part.key}):
        part_numbers = ", ".join(
            str(part.number) for part in parts[1:] if part.key == key
        )
        conditions.append(
            f"NOT EXISTS (SELECT 1 FROM stored AS later WHERE later._part IN ({part_numbers})"
            f" AND later._part > own._part AND later.{key} <=> own.{key})"
        )
    select_list = ", ".join(map(quoted, column_names))
    predicate = " AND ".join(conditions)
    return f"WITH stored AS ({union_sql}) SELECT {select_list} FROM stored AS own WHERE {predicate}"


def _get_next_part_number(folder: Folder) -> str:
    """Return the highest existing number plus one, so a failed write's folder is never reused."""
    used_numbers = (
        int(match[0]) for name in folder.glob("*") if (match := re.match(r"\d+", name))
    )
    return f"{max(used_numbers, default=0) + 1:08d}"

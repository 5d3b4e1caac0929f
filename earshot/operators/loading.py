"""Validation, type casting and schema inference for delivered CSV files.

The input is the record table from `earshot.sources.deliveries`. Fields map by position to their
feed's declared schema, and a file with any bad record is rejected entirely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from earshot.cluster.joins import filter_by_keys
from earshot.cluster.storage import materialize
from earshot.functions.csv_text import (
    matches_type_pattern,
    parse_value,
    split_fields,
    unquote,
)
from earshot.schemas import FEEDS

_LINEAGE_COLUMNS = ("file_name", "record_no", "feed")

# Minimum fraction of a column's values, in tenths, that must match a type for it to be inferred.
INFERENCE_THRESHOLD_TENTHS = 9
_TYPES = {
    "bigint": LongType(),
    "decimal": DecimalType(38, 9),
    "date": DateType(),
    "string": StringType(),
}


def parse_records(records: DataFrame) -> DataFrame:
    """Parse and cast every record once, materializing the result for downstream steps.

    A record's values go into a struct column named after its feed. `reason`, `column_name` and
    `raw_value` describe its first validation error. Records flagged `crowded` are deferred and
    repartitioned before parsing; no other records are shuffled.
    """
    parsed = materialize(_parse_and_validate(records))
    deferred = parsed.dropna(subset="record").select(*_LINEAGE_COLUMNS, "record")
    if not deferred.isEmpty():
        num_partitions = int(
            records.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = deferred.repartition(num_partitions, "file_name", "record_no")
        parsed_deferred = materialize(
            _parse_and_validate(repartitioned.withColumn("crowded", lit(False)))
        )
        parsed = parsed.where("record IS NULL").union(parsed_deferred)
    return parsed.drop("record")


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return the data records with an incorrect field count or a value invalid for its type."""
    return parsed.dropna(subset="reason").select(
        *_LINEAGE_COLUMNS, "reason", "column_name", "raw_value"
    )


def validate_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its `status` and its staged, bad and loaded record counts."""
    counts = parsed.groupBy("file_name", "feed").agg(
        count_if(col("record_no") > 0).alias("staged_records"),
        count("reason").alias("bad_records"),
    )
    return counts.selectExpr(
        "file_name",
        "feed",
        "if(feed IS NULL, 'unassigned', if(bad_records > 0, 'rejected', 'loaded')) AS status",
        "staged_records",
        "bad_records",
        "if(bad_records > 0, 0, staged_records) AS loaded_rows",
    )


def accepted_rows(parsed: DataFrame, file_statuses: DataFrame, feed: str) -> DataFrame:
    """Return the feed's typed rows, excluding files marked as rejected in `file_statuses`."""
    in_feed = col("feed") == feed
    rejected_files = file_statuses.where(
        in_feed & (col("status") == "rejected")
    ).select("file_name")
    data_rows = parsed.where(in_feed & (col("record_no") > 0)).select("file_name", feed)
    return filter_by_keys(data_rows, rejected_files, "left_anti").select(f"{feed}.*")


def infer_columns(records: DataFrame) -> DataFrame:
    """Infer each feed's column names and types from its files alone.

    A column's name is the most frequent header at its position. Its type is the first of bigint,
    decimal and date to meet the inference threshold, falling back to string. Records whose field
    count differs from their file's header are ignored.
    """
    value = col("value")
    type_checks = {
        "bigint": parse_value(value, LongType()).isNotNull(),
        "decimal": matches_type_pattern(value, DecimalType()),
        "date": parse_value(value, DateType()).isNotNull(),
        "string": value.isNotNull(),
    }
    # Scan the raw text once, aggregating to a few rows per file for the remaining steps.
    header = expr("if(record_no = 0, coalesce(lower(value), ''), NULL) AS header")
    file_stats = materialize(
        records.withColumn("fields", _parse_fields(col("record")))
        .selectExpr(
            "*",
            "size(fields) AS width",
            "posexplode_outer(fields) AS (position, value)",
        )
        .dropna(subset="position")
        .groupBy("file_name", "feed", "width", "position", header)
        .agg(*(count_if(check).alias(dtype) for dtype, check in type_checks.items()))
    )
    headers = file_stats.dropna(subset="header")
    column_names = (
        headers.groupBy("feed", "position", "header")
        .count()
        .groupBy("feed", "position")
        .agg(expr("min_by(header, struct(-count, header)) AS column_name"))
    )
    type_counts = (
        file_stats.where("header IS NULL")
        .join(headers.where("position = 0"), ["file_name", "width"], "left_semi")
        .groupBy("feed", "position")
        .agg(*(F.sum(dtype).alias(dtype) for dtype in type_checks))
    )

    def build_candidate(dtype: str, match_count: Column) -> Column:
        return struct(lit(dtype).alias("kind"), match_count.alias("fitting"))

    non_null_count = coalesce("string", lit(0))
    threshold = greatest(non_null_count * INFERENCE_THRESHOLD_TENTHS, lit(1))
    candidates = (
        when(10 * col(dtype) >= threshold, build_candidate(dtype, col(dtype)))
        for dtype in type_checks
    )
    inferred = coalesce(*candidates, build_candidate("string", non_null_count))
    return column_names.join(type_counts, ["feed", "position"], "left").select(
        "feed",
        (col("position") + 1).alias("column_no"),
        "column_name",
        inferred["kind"].alias("inferred_type"),
        non_null_count.alias("filled_values"),
        (non_null_count - inferred["fitting"]).alias("misfit_values"),
    )


def inferred_schema(columns: DataFrame, feed: str) -> StructType:
    """Build the read schema for one feed from the output of `infer_columns`."""
    feed_columns = columns.where(col("feed") == feed).orderBy("column_no").collect()
    return StructType(
        [StructField(c.column_name, _TYPES[c.inferred_type]) for c in feed_columns]
    )


def _parse_fields(record: Column) -> Column:
    return transform(split_fields(record), unquote)


def _parse_and_validate(records: DataFrame) -> DataFrame:
    should_parse = (col("record_no") > 0) & ~col("crowded")
    typed_cols = {
        feed: when(should_parse & (col("feed") == feed), _cast_fields(feed))
        for feed in FEEDS
    }
    error = coalesce(
        *(when(col(feed).isNotNull(), _first_validation_error(feed)) for feed in FEEDS)
    )
    deferred_record = when(col("crowded"), col("record")).alias("record")
    return (
        records.withColumn("fields", when(should_parse, _parse_fields(col("record"))))
        .withColumns(typed_cols)
        .select(*_LINEAGE_COLUMNS, deferred_record, *FEEDS, inline(array(error)))
    )


def _cast_fields(feed: str) -> Column:
    """Cast a record's `fields` to a struct with the feed's schema, using null for invalid values."""
    values = []
    for position, field in enumerate(FEEDS[feed]):
        raw_value = get("fields", position)
        value = (
            raw_value
            if field.dataType == StringType()
            else parse_value(raw_value, field.dataType)
        )
        values.append(value.alias(field.name))
    return struct(*values)


def _first_validation_error(feed: str) -> Column:
    """Return the first validation error in a record's `fields`, or null if they are valid."""

    def build_error(reason: str, column_name: str | None, raw_value: Column) -> Column:
        return struct(
            lit(reason).alias("reason"),
            lit(column_name).cast("string").alias("column_name"),
            raw_value.cast("string").alias("raw_value"),
        )

    field_count_mismatch = array_size("fields") != len(FEEDS[feed])
    checks = [when(field_count_mismatch, build_error("field_count", None, lit(None)))]
    for position, field in enumerate(FEEDS[feed]):
        if field.dataType != StringType():
            value = get("fields", position)
            cast_failed = value.isNotNull() & col(feed)[field.name].isNull()
            checks.append(
                when(cast_failed, build_error("bad_value", field.name, value))
            )
    return coalesce(*checks)

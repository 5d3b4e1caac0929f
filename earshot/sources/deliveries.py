"""Read delivered CSV files from a staging table or a folder into a single table of records.

The columns are `file_name`, `feed`, `record_no`, `record` and `crowded`. The header is record 0.
Empty files and files that match no feed still get a row, with null `record_no` and `record`.
`crowded` flags records from a file that is too large for the single task that processes it.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    struct,
    try_element_at,
    url_decode,
    when,
)

from earshot.cluster.joins import union_all
from earshot.cluster.sizes import bytes_per_task
from earshot.cluster.storage import Folder, escape_glob
from earshot.functions.csv_text import count_quotes, split_records
from earshot.sources.dataset import SourceError, build_file_stream_reader

# Maps name prefixes to feeds. The file name is matched first, then its folders, nearest first.
FEED_PREFIXES = {
    "customers": "customers",
    "purchases": "purchases",
    "transactions": "purchases",
    "call_transcripts": "call_transcripts",
}

# Default maximum number of files per micro-batch; the rest are deferred to the next batch.
_PATHS_PER_BATCH = 10_000

_BLOCK_LINE_BITS = 20
_RECORDS_IN_BLOCK = "if(starts_inside, records_if_inside, records_if_outside)"
_CSV_LISTING_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.{csv,csv.gz,CSV}",
}


def staged_records(staged_files: DataFrame) -> DataFrame:
    """Explode a staging table with one file per row into CSV records, in a single scan."""
    is_oversized = (octet_length("content") > bytes_per_task(staged_files)).alias(
        "crowded"
    )
    files = staged_files.select("file_name", "feed", "content", is_oversized)
    exploded = posexplode_outer(split_records(col("content"))).alias("place", "record")
    return files.select("file_name", "feed", "crowded", exploded).selectExpr(
        "file_name", "feed", "bigint(place) AS record_no", "record", "crowded"
    )


def read_folder_records(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[str],
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read records for `feeds` from the `.csv` and `.csv.gz` files in a folder.

    If `paths` is given, only those files are read. When a single feed is requested, files whose
    path matches no feed default to it. Otherwise they are listed with a null feed.
    """
    feed = _infer_feed(col("file_name"), feeds[0] if len(feeds) == 1 else None)
    escaped_paths = [
        escape_glob(path) for path in ([folder] if paths is None else paths)
    ]
    source = spark.read.text(escaped_paths, lineSep="\n", **_CSV_LISTING_OPTIONS)
    input_files = pa.array(source.inputFiles(), pa.string())
    if paths is None and not len(input_files):
        raise SourceError(f"There are no CSV files in {folder}.")
    # A compressed file is read by a single task, so split it into blocks by line number.
    chunk_id = shiftright(monotonically_increasing_id(), _BLOCK_LINE_BITS)
    lines = source.select(
        _relative_name(spark, folder, col("_metadata.file_path")).alias("file_name"),
        struct("_metadata.file_block_start", chunk_id).alias("block"),
        col("value").alias("line"),
    )
    listing = spark.createDataFrame(pa.table({"path": input_files}))
    files = listing.select(
        _relative_name(spark, folder, col("path")).alias("file_name")
    )
    is_requested = feed.isin(*feeds)
    records = union_all(
        [
            files.where(is_requested | feed.isNull()),
            _assemble_records(lines.where(is_requested)),
        ]
    )
    return records.select(
        "file_name",
        feed.alias("feed"),
        "record_no",
        "record",
        lit(False).alias("crowded"),
    )


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the `path` of each CSV file that lands in a folder, without opening the files."""
    reader = build_file_stream_reader(
        spark, files_per_batch or _PATHS_PER_BATCH
    ).options(**_CSV_LISTING_OPTIONS)
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.load(escape_glob(folder), "binaryFile", schema).select("path")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into numbered CSV records across file blocks that are read in parallel.

    A line starts a record when an even number of quotes precede it. The quote parity at the start
    of a block is unknown, so each block counts its records for both parities. A second pass over
    one summary row per block then resolves which one applies.
    """
    counted_lines = _count_records_within_blocks(lines)
    is_record_start = expr("filled AND odd_quotes_before = starts_inside")
    # An unclosed quote would merge the rest of the file into one record. That record is malformed
    # regardless of what follows, so keep only its first line, which is enough to detect it.
    is_continuation = expr(
        "odd_quotes_before <> starts_inside AND NOT record_no <=> unclosed_record"
    )
    record = expr("listagg(line, chr(10)) WITHIN GROUP (ORDER BY block, line_in_block)")
    return (
        counted_lines.join(
            _resolve_block_boundaries(counted_lines), ["file_name", "block"]
        )
        .withColumn("record_no", expr(f"records_before + {_RECORDS_IN_BLOCK} - 1"))
        .where(is_record_start | is_continuation)
        .groupBy("file_name", "record_no")
        .agg(regexp_replace(record, r"\r\z", "").alias("record"))
    )


def _count_records_within_blocks(lines: DataFrame) -> DataFrame:
    """Add running record counts per block for both initial states: inside and outside quotes."""
    running_window = (
        Window.partitionBy("file_name", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    non_empty = col("filled")
    quotes = col("quotes")
    odd_parity = col("odd_quotes_before")
    return (
        lines.withColumn("line_no", monotonically_increasing_id())
        .withColumn("filled", ~col("line").isin("", "\r"))
        .withColumn("quotes", count_quotes(col("line")))
        .select(
            "*",
            row_number().over(running_window).alias("line_in_block"),
            ((F.sum(quotes).over(running_window) - quotes) % 2 == 1).alias(
                "odd_quotes_before"
            ),
        )
        .select(
            "*",
            count_if(non_empty & ~odd_parity)
            .over(running_window)
            .alias("records_if_outside"),
            count_if(non_empty & odd_parity)
            .over(running_window)
            .alias("records_if_inside"),
        )
    )


def _resolve_block_boundaries(counted_lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state, record offset and its file's unclosed record."""
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("block")
    quotes = col("quotes")
    record_count = expr(_RECORDS_IN_BLOCK)
    ends_in_quotes = F.sum(quotes).over(file_window) % 2 == 1
    return (
        counted_lines.groupBy("file_name", "block")
        .agg(
            F.sum(quotes).alias("quotes"),
            F.max("records_if_outside").alias("records_if_outside"),
            F.max("records_if_inside").alias("records_if_inside"),
        )
        .withColumn(
            "starts_inside", (F.sum(quotes).over(running_window) - quotes) % 2 == 1
        )
        .select(
            "file_name",
            "block",
            "starts_inside",
            (F.sum(record_count).over(running_window) - record_count).alias(
                "records_before"
            ),
            when(ends_in_quotes, F.sum(record_count).over(file_window) - 1).alias(
                "unclosed_record"
            ),
        )
    )


def _relative_name(spark: SparkSession, folder: str, uri: Column) -> Column:
    location = Folder(spark, folder)
    base_uri = location.uri()
    if location.is_file():
        base_uri = base_uri.rpartition("/")[0]
    depth = len([part for part in base_uri.split("/") if part])
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, rf"\A(?:[^/]+/+){{{depth}}}", "")


def _infer_feed(file_name: Column, default_feed: str | None) -> Column:
    prefix = regexp_extract(
        lower(file_name), rf"\A(?:.*/)?({'|'.join(FEED_PREFIXES)})", 1
    )
    feed_by_prefix = create_map(
        *(lit(name) for pair in FEED_PREFIXES.items() for name in pair)
    )
    return coalesce(try_element_at(feed_by_prefix, prefix), lit(default_feed))

"""Write tables as CSV in the feed format, and read trusted files in that format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructType

from earshot.cluster.storage import SUCCESS_MARKER_OPTIONS, Folder

# One header row; quotes inside quoted fields are escaped by doubling; whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Most readers cannot split multiline CSV files, so cap the file size.
RECORDS_PER_FILE = 500_000


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, mapping columns to `schema` by position. A malformed record fails the job."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )


def write_csv(df: DataFrame, folder: str, columns: Sequence[str] | None = None) -> None:
    """Write the selected columns, in order, to a folder of CSV files with uppercase headers.

    Columns prefixed with an underscore are internal and excluded. Line endings in string values
    are normalized to LF. The folder must be new or empty; use `Warehouse.export_csv` for an export
    that can be overwritten.
    """
    if Folder(df.sparkSession, folder).glob("*"):
        raise FileExistsError(f"The folder {folder} is not empty.")

    dtypes = dict(df.dtypes)
    export_cols = [name for name in columns or df.columns if not name.startswith("_")]
    exprs = [
        regexp_replace(name, r"\r\n?", "\n") if dtypes[name] == "string" else col(name)
        for name in export_cols
    ]
    export_df = df.select(*exprs).toDF(*(name.upper() for name in export_cols))
    writer = export_df.write.options(
        **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    # Quote nulls in single-column output; otherwise they become blank lines, which readers skip.
    null_value = '""' if len(export_cols) == 1 else ""
    writer.csv(
        folder, mode="append", lineSep="\n", nullValue=null_value, emptyValue=null_value
    )

"""Generate synthetic CSV feeds for trying out the library."""

from pyspark.sql import DataFrame

from earshot import schemas
from earshot.cluster.storage import Folder
from earshot.operators.quality import row_counts
from earshot.sources.csv_files import read_csv, write_csv
from earshot.sources.synthetic import generate_calls, generate_purchases


def write_sample_feeds(
    customers: DataFrame, products: DataFrame, folder: str, seed: int = 0
) -> DataFrame:
    """Write synthetic customers, purchases and calls as CSV feeds, and return the row counts."""
    spark = customers.sparkSession
    feeds = {
        "customers": customers,
        "purchases": generate_purchases(customers, products, seed),
        "call_transcripts": generate_calls(customers, products, seed),
    }
    written_feeds = {}
    for feed, df in feeds.items():
        path = (Folder(spark, folder) / feed).path
        write_csv(df, path)
        written_feeds[feed] = read_csv(spark, path, schemas.FEEDS[feed])
    return row_counts(written_feeds)

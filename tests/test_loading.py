"""Tests for CSV ingestion and export. The files are synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from earshot import schemas
from earshot.operators.loading import validate_files, inferred_schema, parse_records
from earshot.plans import loads
from earshot.sources.csv_files import read_csv, write_csv
from earshot.sources.dataset import SourceError
from earshot.sources.deliveries import read_folder_records, staged_records
from earshot.sources.warehouse import LOAD_HISTORY, Warehouse
from tests.support import (
    assert_matches_sql,
    to_multiset,
    day,
    frame,
    read_tables,
    run_sql,
    setting,
)

EDGE_CASE_TEXTS = [
    'a, "b"\n\nc — é\n',
    '"',
    '""',
    "\n",
    " padded\t",
    "\\",
    '\\"',
    "#x",
    "NULL",
    None,
]


@pytest.fixture(scope="module")
def csv_folder(small_data, tmp_path_factory):
    """Write the sample data's staged files to disk and return the folder path."""
    folder = tmp_path_factory.mktemp("csv") / "new + old files"
    folder.mkdir()
    for file in read_tables(small_data, "staged_files")["staged_files"].to_pylist():
        (folder / file["file_name"]).write_bytes(file["content"].encode())
    return str(folder)


def test_folder_load_matches_staged_table_load(
    spark, small_data, csv_folder, tmp_path, caplog
):
    warehouse = Warehouse(spark, tmp_path)
    report_df = loads.load_sanity_report(spark, csv_folder, warehouse)
    assert_matches_sql(report_df, small_data, "load_totals")
    assert_matches_sql(
        warehouse.read("raw.call_transcripts"), small_data, "loaded_calls"
    )
    assert_matches_sql(
        loads.csv_bad_records(spark, csv_folder), small_data, "bad_records"
    )
    assert min(row[0] for row in run_sql(small_data, "bad_records")[1]) in caplog.text


def test_large_file_loads_when_partitions_split_quoted_fields(spark, tmp_path):
    texts = random.Random(1).choices([*EDGE_CASE_TEXTS, "long\n" * 150], k=200)
    rows = [(i, None, day("2024-02-29"), text) for i, text in enumerate(texts)]
    content = io.StringIO()
    csv.writer(content).writerows([schemas.CALL_COLUMNS, *rows])
    (tmp_path / "anything.csv").write_bytes(content.getvalue().encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        assert to_multiset(
            loads.load_call_transcripts(spark, str(tmp_path))
        ) == to_multiset(rows)


def test_compressed_file_is_split_into_line_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("earshot.sources.deliveries._BLOCK_LINE_BITS", 2)
    content = "h\n" + "".join(f'{i},,,"a\nb\nc"\n' for i in range(50))
    (tmp_path / "calls.csv.gz").write_bytes(gzip.compress(content.encode()))
    loaded_df = loads.load_call_transcripts(spark, str(tmp_path))
    assert to_multiset(loaded_df) == to_multiset(
        (i, None, None, "a\nb\nc") for i in range(50)
    )


def test_rejects_only_the_file_with_a_malformed_record(spark, tmp_path):
    input_dir = tmp_path / "in" / "transactions"
    input_dir.mkdir(parents=True)
    (input_dir / "good.csv.gz").write_bytes(gzip.compress(b"h\n1,2,,,,3.456,4\n"))
    (input_dir / "open_quote.csv").write_text(
        'h\n1,2,,,,3,4\n1,2,,,,3,4,"x\n1,2,,,,3,4\n'
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    loaded_df = loads.load_purchases(spark, str(tmp_path / "in"), warehouse)
    assert [str(row.amount) for row in loaded_df.collect()] == ["3.46"]
    assert to_multiset(
        warehouse.read(LOAD_HISTORY).select("file_name", "status")
    ) == to_multiset(
        [
            ("transactions/good.csv.gz", "loaded"),
            ("transactions/open_quote.csv", "rejected"),
        ]
    )


def test_unclosed_quote_does_not_merge_remaining_lines_into_record(spark, tmp_path):
    (tmp_path / "customers.csv").write_text('h\n"a\nb"\n1,"stray\n' + "2,more\n" * 500)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        records = read_folder_records(spark, str(tmp_path), ["customers"]).dropna()
        actual = to_multiset(records.select("record_no", "record"))
    assert actual == to_multiset(enumerate(["h", '"a\nb"', '1,"stray']))


def test_oversized_staged_file_is_split_across_partitions(spark):
    content = "h\n" + "".join(f"{i},,,x\n" for i in range(400))
    files = [
        (name, "call_transcripts", None, text)
        for name, text in [("a", content), ("b", "h")]
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        records = parse_records(staged_records(frame(spark, files, "staged_files")))
        rows = (
            records.where("file_name = 'a'")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.record_no for row in rows) == list(range(401))
    assert len({row.task for row in rows}) > 4
    assert to_multiset(validate_files(records).select("loaded_rows")) == to_multiset(
        [(400,), (0,)]
    )


def test_load_fails_if_folder_has_no_csv_files(spark, tmp_path):
    with pytest.raises(SourceError, match="no CSV files"):
        loads.load_customers(spark, str(tmp_path))


def test_loads_dated_folders_and_reports_unassigned_files(spark, tmp_path, caplog):
    names = [
        "2025-11-01/customers.csv",
        "purchases/2025/customers_eu/part.csv",
        "notes/todo.csv",
    ]
    for name in names:
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_text("h\n1,,,,,,\n")
    warehouse = Warehouse(spark, tmp_path / "out")
    loads.load_sanity_report(spark, str(tmp_path / "in"), warehouse)
    history_df = warehouse.read(LOAD_HISTORY).select("file_name", "status")
    assert to_multiset(history_df) == to_multiset(
        zip(names, ["loaded", "loaded", "unassigned"], strict=True)
    )
    assert "notes/todo.csv (unassigned)" in caplog.text

    with pytest.raises(SourceError, match="No file or subfolder"):
        loads.load_sanity_report(spark, str(tmp_path / "in" / "notes"), warehouse)
    assert warehouse.read("raw.customers").count() == 2


def test_reads_csv_with_inferred_schema(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        "ID,Paid,Day,Note\n1,2.5,2024-02-29,x\n2,3,,7\n"
    )
    schema = inferred_schema(loads.csv_infer_schema(spark, str(tmp_path)), "customers")
    assert (
        schema.simpleString()
        == "struct<id:bigint,paid:decimal(38,9),day:date,note:string>"
    )
    expected = [(1, 2.5, day("2024-02-29"), "x"), (2, 3, None, "7")]
    assert to_multiset(read_csv(spark, str(tmp_path), schema)) == to_multiset(expected)


def test_export_round_trips_through_both_readers(spark, tmp_path):
    rows = [
        (i, None, day("0001-01-01"), text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_csv(frame(spark, rows, "call_transcripts"), str(tmp_path))
    assert to_multiset(read_csv(spark, str(tmp_path), schemas.CALLS)) == to_multiset(
        rows
    )
    assert to_multiset(
        loads.load_call_transcripts(spark, str(tmp_path))
    ) == to_multiset(rows)


def test_export_writes_selected_public_columns_and_overwrites_previous(spark, tmp_path):
    df = frame(spark, [(1, "x\r\ny\rz", 2)], "a int, b string, _hidden int").coalesce(1)
    Warehouse(spark, tmp_path).export_csv("things", df)
    Warehouse(spark, tmp_path).export_csv("things", df, ["b", "_hidden", "a"])
    files = list(tmp_path.rglob("*.csv"))
    assert files[0].parent == Path(Warehouse(spark, tmp_path).export_path("things"))
    assert [file.read_bytes() for file in files] == [b'B,A\n"x\ny\nz",1\n']


def test_export_preserves_single_column_null_row(spark, tmp_path):
    write_csv(
        frame(spark, [(None,), ("",), ("x",)], "a string").coalesce(1), str(tmp_path)
    )
    (file,) = tmp_path.glob("*.csv")
    assert list(csv.reader(io.StringIO(file.read_text()))) == [["A"], [""], [""], ["x"]]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_csv_fails_on_malformed_field(spark, tmp_path):
    (tmp_path / "calls.csv").write_text("a,b,c,d\nseven,1,2024-01-01,hello\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED|FAILED_READ"
    ):
        read_csv(spark, str(tmp_path), schemas.CALLS).collect()

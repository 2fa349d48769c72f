"""Raw export CSV files and the CSV output tables keep every byte of text.

All addresses, texts and identifiers written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import export_rows, rows_by
from tracefold.config import TransformConfig
from tracefold.operators.messages import clean_messages
from tracefold.plans.transform import transform_csv_exports
from tracefold.sources.export_csv import read_export
from tracefold.sources.export_lines import scan_export_lines
from tracefold.sources.message_csv import read_messages, write_csv_table, write_tables

# Hand-made export text covering quoting, blank lines, short rows and odd bytes.
RECORDS = [
    '\ufeff"APD1",',
    "",
    "   ",
    ",",
    "APD2",
    'a@b.com,"x, ""q"""',
    'a@b.com,"line one{sep}line two"',
    'a@b.com,"c:\\d\\"',
    'a@b.com,"  padded  "',
    "a@b.com,NA",
]
EXPECTED = [
    ("APD1", None),
    (None, None),
    ("APD2", None),
    ("a@b.com", 'x, "q"'),
    ("a@b.com", "line one{sep}line two"),
    ("a@b.com", "c:\\d\\"),
    ("a@b.com", "  padded  "),
    ("a@b.com", "NA"),
]


def _write_export(folder: str, export_id: int, sep: str, lines: list[str]) -> None:
    part = os.path.join(folder, f"export_id={export_id}")
    os.makedirs(part, exist_ok=True)
    text = sep.join(line.replace("{sep}", sep) for line in lines) + sep
    with open(os.path.join(part, "export.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.mark.parametrize("sep", ["\n", "\r\n"])
def test_read_export_keeps_values_and_order(spark, scratch, sep):
    _write_export(scratch, 7, sep, RECORDS)
    got = rows_by(read_export(spark, scratch), "row_num")
    want = [(c1, c2.replace("{sep}", sep) if c2 else c2) for c1, c2 in EXPECTED]
    assert [(r["col1"], r["col2"]) for r in got] == want
    assert [r["row_num"] for r in got] == list(range(1, len(want) + 1))
    assert {r["export_id"] for r in got} == {7}


def test_read_export_rejects_overlong_records(spark, scratch):
    folder = os.path.join(scratch, "files")
    _write_export(folder, 1, "\n", ["APD1,", "a@b.com,one,two"])
    with pytest.raises(Exception, match="more than two fields"):
        read_export(spark, folder).collect()


def test_message_table_round_trip(spark, scratch):
    # Made-up export with text that CSV writers commonly damage.
    records = [
        ("APD1", None),
        ("Date and time:", "1/2/20 3:04:05 PM"),
        ("a@b.com", "  spaced  "),
        ("a@b.com", None),
        ("b@c.com", 'quote " and, comma'),
        ("b@c.com", "crlf\r\ninside"),
        ("b@c.com", "back\\slash"),
        ("c@d.com", "[Deleted Message]"),
    ]
    messages = clean_messages(export_rows(spark, records))
    path = os.path.join(scratch, "clean_messages")
    write_csv_table(messages, path)
    back = read_messages(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [
        (f.name, f.dataType) for f in messages.schema
    ]
    assert rows_by(back, "row_num") == rows_by(messages, "row_num")
    assert back.where(F.col("message_text") == "").count() == 1


def test_write_tables_counts_rows(spark, scratch):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "k int, xs array<string>")
    counts = write_tables({"t": df}, scratch)
    assert counts == {"t": 2}
    text = "".join(
        open(os.path.join(scratch, "t", f), encoding="utf-8").read()
        for f in sorted(os.listdir(os.path.join(scratch, "t")))
        if f.endswith(".csv")
    )
    assert '"[""a"",""b""]"' in text


def test_na_tokens_option(spark, scratch):
    folder = os.path.join(scratch, "files")
    _write_export(folder, 3, "\n", ["APD1,", "a@b.com,NA", "a@b.com,#N/A", "a@b.com,NAB"])
    plain = rows_by(read_export(spark, folder), "row_num")
    assert [r["col2"] for r in plain] == [None, "NA", "#N/A", "NAB"]
    tokens = rows_by(read_export(spark, folder, na_tokens=True), "row_num")
    assert [r["col2"] for r in tokens] == [None, None, None, "NAB"]


@pytest.mark.parametrize("sep", ["\n", "\r\n"])
def test_lines_of_split_files_make_the_same_records(spark, scratch, sep):
    _write_export(scratch, 7, sep, RECORDS)
    want = [(c1, c2.replace("{sep}", sep) if c2 else c2) for c1, c2 in EXPECTED]
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("16", "50", usual):  # cut inside records, between them, and not at all
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = rows_by(scan_export_lines(spark, scratch), "ord")
            assert [(r["col1"], r["col2"]) for r in got] == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_records_cut_by_batches_of_lines(spark, scratch):
    long = '"' + "{sep}".join(f"line {n}" for n in range(9)) + '"'
    for export_id, sep in ((7, "\n"), (8, "\r\n"), (9, "\n")):
        _write_export(scratch, export_id, sep, [*RECORDS, f"a@b.com,{long}", "b@c.com,end"])
    whole = rows_by(scan_export_lines(spark, scratch), "export_id", "ord")
    assert [r["col2"] for r in whole if r["export_id"] == 8][-2:] == [long.strip('"').replace("{sep}", "\r\n"), "end"]
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in ("1", "2", "5"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            assert rows_by(scan_export_lines(spark, scratch), "export_id", "ord") == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)


def test_records_of_split_files_are_numbered_where_they_lie(spark, scratch):
    one_line = [line for line in RECORDS if "{sep}" not in line]
    _write_export(scratch, 7, "\n", RECORDS)
    _write_export(scratch, 8, "\r\n", ["\ufeff", *one_line[1:], '"\ufeff"', "a@b.com,end"])
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("16", "50", usual):  # cut inside records, between them, and not at all
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            records = read_export(spark, scratch)
            got = rows_by(records, "export_id", "row_num")
            assert [(r["row_num"], r["col1"], r["col2"]) for r in got if r["export_id"] == 7] == [
                (n, c1, c2.replace("{sep}", "\n") if c2 else c2) for n, (c1, c2) in enumerate(EXPECTED, 1)
            ]
            # A byte-order mark alone is a blank line only at the start of a file.
            want = [pair for pair in EXPECTED[1:] if "{sep}" not in (pair[1] or "")]
            want = [(n, *pair) for n, pair in enumerate([*want, ("\ufeff", None), ("a@b.com", "end")], 1)]
            for table in (records, read_export(spark, scratch, one_line_records=True)):
                got = rows_by(table.where("export_id = 8"), "row_num")
                assert [(r["row_num"], r["col1"], r["col2"]) for r in got] == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    # Numbering sends no records to other tasks.
    assert "Repartition" not in records._jdf.queryExecution().optimizedPlan().toString()


def test_counting_records_rejects_overlong_ones(spark, scratch):
    _write_export(scratch, 1, "\n", ["APD1,", "a@b.com,one,two"])
    with pytest.raises(Exception, match="more than two fields"):
        read_export(spark, scratch).count()


def test_whole_records_stay_where_they_were_read(spark, scratch):
    _write_export(scratch, 7, "\n", RECORDS)
    plan = scan_export_lines(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    # Only the pieces of cut records are gathered; whole records join them afterwards.
    assert plan.startswith("Union") and re.search(r"Filter .*NOT _whole#", plan)


def test_csv_files_to_written_tables(spark, scratch):
    files, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
    lines = ["APD1,", "  ", "Date and time:,2021-03-04 05:06", "", "a@b.com,hello", "b@c.com,"]
    _write_export(files, 1, "\n", lines)
    _write_export(files, 2, "\r\n", lines)
    config = TransformConfig(datetime_format="yyyy-MM-dd HH:mm")
    for one_line in (False, True):
        result = transform_csv_exports(spark, files, out, config, one_line_records=one_line)
        assert result.totals == {"conversations": 2, "messages": 4}
        got = rows_by(spark.read.parquet(os.path.join(out, "clean_messages")), "export_id", "row_num")
        assert [(r["row_num"], r["message_text"]) for r in got] == [(3, "hello"), (4, "")] * 2
        assert {r["conversation_datetime"] for r in got} == {dt.datetime(2021, 3, 4, 5, 6)}
    _write_export(files, 3, "\n", ["APD1,", "a@b.com,one,two"])
    with pytest.raises(Exception, match="more than two fields"):
        transform_csv_exports(spark, files, os.path.join(scratch, "none"))
    assert not os.path.exists(os.path.join(scratch, "none"))

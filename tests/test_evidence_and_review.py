"""Sealed exports, review sets and the archive.  All addresses and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os

import pytest

from tests.conftest import data_dir
from tests.helpers import export_rows, rows_by
from tracefold.operators.messages import clean_messages
from tracefold.plans import evidence, review, runs
from tracefold.plans.archive import read_archive, write_archive

RECORDS = [("APD1", None), ("a@example.org", "é"), ("b@example.org", ""), ("x|1:y", None), ("APD2", "-")] * 5


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_manifest(records, size: int) -> tuple[str, list[str]]:
    def field(x):
        return "-" if x is None else f"{len(x.encode())}:{x}"

    hashes = [_sha(f"{n}|{field(a)}|{field(b)}") for n, (a, b) in enumerate(records, 1)]
    pieces = [_sha("".join(hashes[k : k + size])) for k in range(0, len(hashes), size)]
    return _sha("".join(pieces)), pieces


def test_manifest_matches_a_plain_version(spark):
    rows = export_rows(spark, RECORDS)
    pieces = evidence.piece_hashes(rows.unionByName(rows.limit(7)).repartition(5), piece_records=4)
    manifest, expected = _plain_manifest(RECORDS, 4)
    assert [r["piece_hash"] for r in rows_by(pieces, "piece")] == expected
    assert rows_by(evidence.manifest_of(pieces), "export_id") == [
        {"export_id": 1, "records": 25, "pieces": 7, "manifest_hash": manifest}
    ]


def test_changed_added_and_missing_pieces_are_named(spark):
    changed = list(RECORDS)
    changed[9] = ("a@example.org", "altered")
    earlier = evidence.piece_hashes(export_rows(spark, RECORDS).unionByName(export_rows(spark, RECORDS[:3], 2)), piece_records=4)
    later = evidence.piece_hashes(export_rows(spark, changed).unionByName(export_rows(spark, RECORDS[:2], 3)), piece_records=4)
    found = evidence.changed_pieces(earlier, later, piece_records=4)
    assert [tuple(r.values()) for r in rows_by(found, "export_id")] == [
        (1, 2, "changed", 9, 12), (2, 0, "missing", 1, 3), (3, 0, "added", 1, 2)
    ]
    assert evidence.changed_pieces(earlier, earlier).count() == 0


def test_manifest_job_writes_changes_beside_the_earlier_manifest(spark, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    evidence.evidence_manifest_job(spark, export_rows(spark, RECORDS), first)
    evidence.evidence_manifest_job(spark, export_rows(spark, RECORDS[:-1]), second, earlier_dir=first)
    assert [r["change"] for r in rows_by(spark.read.parquet(f"{second}/evidence_changes"), "piece")] == ["changed"]
    with pytest.raises(ValueError):
        evidence.evidence_manifest_job(spark, export_rows(spark, RECORDS), first, earlier_dir=first)


@pytest.fixture
def messages(spark):
    records = [("a@example.org", "before"), ("APD1", None), ("a@example.org", "Alpha one"), ("b@example.org", "no")]
    records += [("APD2", None), ("c@example.org", "nothing")]
    rows = export_rows(spark, records)
    for export_id in (2, 3, 4):
        rows = rows.unionByName(export_rows(spark, records, export_id))
    return clean_messages(rows)


@pytest.fixture
def exports(spark):
    return spark.createDataFrame([(1, "M"), (1, "M"), (2, "M"), (3, None)], "export_id long, matter_code string")


def test_review_set_holds_whole_conversations_numbered_per_matter(spark, messages, exports, scratch, monkeypatch):
    monkeypatch.setattr(review, "SLICE_RECORDS", 1)  # every message in a slice of its own
    found = review.review_set_job(spark, messages, exports, scratch, terms=["ALPHA", "one", "ALPHA", "!"])
    keys = ["matter_code", "review_number", "export_id", "row_num", "hit_terms"]
    assert [[r[k] for k in keys] for r in rows_by(found, "export_id", "row_num")] == [
        ["M", 1, 1, 3, ["ALPHA", "one"]], ["M", 2, 1, 4, []],
        ["M", 3, 2, 3, ["ALPHA", "one"]], ["M", 4, 2, 4, []],
        [None, 1, 3, 3, ["ALPHA", "one"]], [None, 2, 3, 4, []],
        [None, 3, 4, 3, ["ALPHA", "one"]], [None, 4, 4, 4, []],
    ]
    report = rows_by(spark.read.parquet(f"{scratch}/search_term_report"), "term")
    assert [(r["term"], r["messages"]) for r in report] == [("!", 0), ("ALPHA", 4), ("one", 4)]
    assert review.review_set(review.mark_hits(messages, []), exports).count() == 0


def test_sample_grows_without_changing(messages, exports):
    marked = review.mark_hits(messages, ["alpha"])
    whole = rows_by(review.elusion_sample(marked, exports, size=9), "matter_code", "draw_number")
    assert [(r["matter_code"], r["draw_number"], r["population"]) for r in whole] == [
        *[(None, n, 4) for n in range(1, 5)], *[("M", n, 4) for n in range(1, 5)]
    ]
    assert all(r["message_text"] in ("before", "nothing") for r in whole)
    smaller = rows_by(review.elusion_sample(marked.repartition(3), exports, size=2), "matter_code", "draw_number")
    assert smaller == [r for r in whole if r["draw_number"] <= 2]
    lots = [_sha(f"1:{r['export_id']}:{r['row_num']}") for r in whole]
    assert lots[:4] == sorted(lots[:4]) and lots[4:] == sorted(lots[4:])


def test_archive_reads_one_month_alone(spark, scratch):
    archive = runs.message_archive_job(spark, data_dir("odd"))
    path = f"{scratch}/archive"
    write_archive(archive, path)
    write_archive(archive, path)  # replaces
    assert read_archive(spark, path).count() == archive.count()
    month = read_archive(spark, path, "2022-03")
    assert month.count() == archive.where("date_format(sent_at, 'yyyy-MM') = '2022-03'").count() > 0
    assert "PartitionFilters: [isnotnull(month" in month._jdf.queryExecution().toString()
    assert read_archive(spark, path, "undated").count() == archive.where("sent_at IS NULL").count() > 0

"""Differences between two versions of an export."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

from tracefold.plans.comparison import export_changes, export_comparison_job

COLUMNS = "export_id long, row_num long, col1 string, col2 string"


def version(spark, exports):
    rows = [(e, n, *r) for e, records in exports.items() for n, r in enumerate(records, 1)]
    return spark.createDataFrame(rows, COLUMNS)


def assert_explains(earlier, later, changes):
    """Without removed and added records both versions are equal, field by field."""
    gone = {(r.export_id, r.earlier_row_num): (r.col1, r.col2) for r in changes if r.change == "removed"}
    come = {(r.export_id, r.later_row_num): (r.col1, r.col2) for r in changes if r.change == "added"}
    assert len(gone) + len(come) == len(changes)
    for export in earlier.keys() | later.keys():
        old, new = earlier.get(export, []), later.get(export, [])
        for records, found in ((old, gone), (new, come)):
            assert all(records[n - 1] == fields for (e, n), fields in found.items() if e == export)
        assert [r for n, r in enumerate(old, 1) if (export, n) not in gone] == [
            r for n, r in enumerate(new, 1) if (export, n) not in come
        ]


def test_removed_added_and_edited_records(spark, scratch):
    old = [("a", "1"), ("b", None), ("c", "3"), ("c", "3"), ("d", "4"), ("e", "5")]
    new = [("a", "1"), ("b", ""), ("c", "3"), ("d", "4"), ("x", "9"), ("e", "5")]
    earlier, later = {1: old, 2: old, 3: old[:1]}, {1: new, 2: old, 4: new[:1]}
    written = export_comparison_job(spark, version(spark, earlier), version(spark, later), scratch)
    rows = written.collect()
    assert_explains(earlier, later, rows)
    assert sorted((r.export_id, r.change, r.col1, r.col2) for r in rows if r.col1 != "b") == [
        (1, "added", "x", "9"), (1, "removed", "c", "3"), (3, "removed", "a", "1"), (4, "added", "a", "1"),
    ]
    assert sorted((r.change, r.earlier_row_num, r.later_row_num, r.col2) for r in rows if r.col1 == "b") == [
        ("added", None, 2, ""), ("removed", 2, None, None),
    ]


def test_slices_and_short_lists_keep_the_order(spark):
    draw = random.Random(5)
    old = [("s", str(draw.randrange(400))) for _ in range(600)]  # many records repeat
    new = [r for r in old if draw.random() > 0.05]
    new.insert(500, new.pop(20))  # a moved record
    new[100:100] = [("new", str(n)) for n in range(30)]
    earlier, later = {1: old, 2: [("s", "same")] * 50}, {1: new, 2: [("s", "same")] * 43}
    frames = version(spark, earlier), version(spark, later)
    least = sum(
        len(a) + len(b) - 2 * sum(m.size for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
        for a, b in ((earlier[e], later[e]) for e in earlier)
    )
    changes = export_changes(*frames).collect()
    assert_explains(earlier, later, changes)
    assert len(changes) <= least
    assert_explains(earlier, later, export_changes(*frames, slice_records=16, list_records=4).collect())


def test_empty_and_equal_versions(spark):
    records = version(spark, {1: [("a", None), ("a", None), ("b", "2")]})
    none = records.limit(0)
    assert export_changes(records, records).count() == 0
    assert export_changes(none, none).count() == 0
    assert export_changes(none, records).where("change = 'added'").count() == 3


def test_few_differences_are_fetched_without_moving_the_versions(spark, scratch):
    rows = spark.range(1, 20_001).selectExpr("1L AS export_id", "id AS row_num", "'a' AS col1", "sha2(string(id), 256) AS col2")
    rows.write.parquet(f"{scratch}/earlier")
    rows.selectExpr("export_id", "row_num", "col1", "IF(row_num = 9, 'x', col2) AS col2").write.parquet(f"{scratch}/later")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")  # less than a version
        changes = export_changes(spark.read.parquet(f"{scratch}/earlier"), spark.read.parquet(f"{scratch}/later"))
        assert sorted((r.change, r.earlier_row_num, r.later_row_num) for r in changes.collect()) == [("added", None, 9), ("removed", 9, None)]
        assert "Exchange hashpartitioning" not in changes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)

"""Streams read a table that is one parquet file as well as one that is a folder of part files.

All addresses and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from tests.helpers import export_rows
from tracefold.plans import runs
from tracefold.schemas import MESSAGE_FEED

STREAMS = {
    "stream_clean_messages": 3,
    "stream_land_export_rows": 4,
    "stream_conversation_sessions": 2,
    "stream_feed_dedup": 4,
    "stream_feed_message_state": 3,
    "stream_hourly_activity_watermarked": 1,
    "stream_hourly_feed_activity": 2,
    "stream_late_arrivals": 1,
    "stream_spoliation_alerts": 1,
}


def _tables(spark):
    start, minute = dt.datetime(2022, 5, 1, 10), dt.timedelta(minutes=1)
    feed = [
        (1, "post", None, "c", "ann@x.example", start, start + minute, "see above"),
        (2, "post", None, "c", "bo@x.example", start + 2 * minute, start + 90 * minute, "fine"),
        (3, "delete", 1, "c", "ann@x.example", start + 3 * minute, start + 4 * minute, None),
        (4, "post", None, "c", "bo@x.example", start + 9000 * minute, start + 9001 * minute, "later"),
    ]
    records = [("APD1", None), *[(f"{name}@x.example", "text") for name in ("ann", "bo", "cy")]]
    return {"message_feed": spark.createDataFrame(feed, MESSAGE_FEED), "export_rows": export_rows(spark, records)}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_files_and_folders(spark, scratch, name):
    for table, rows in _tables(spark).items():
        rows.repartition(3).write.parquet(os.path.join(scratch, "folders", f"{table}.parquet"))
        rows.coalesce(1).write.parquet(os.path.join(scratch, table))
        os.makedirs(os.path.join(scratch, "files"), exist_ok=True)
        (part,) = glob.glob(os.path.join(scratch, table, "*.parquet"))
        shutil.copy(part, os.path.join(scratch, "files", f"{table}.parquet"))
    run = getattr(runs, name)
    found = {layout: sorted(map(str, run(spark, os.path.join(scratch, layout)).collect())) for layout in ("files", "folders")}
    assert found["folders"] == found["files"]
    assert len(found["folders"]) == STREAMS[name]

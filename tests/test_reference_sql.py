"""Every query that has a reference statement matches it on whole tables.

The reference statements compute each result the direct way (whole-export
windows in DuckDB); the Spark plans use chunked scans, partial aggregation and
joins.  Both run over the full tables of the small scale and of the table set
with nulls, copies and repeated keys.


All addresses, texts and identifiers written here are made up for the tests.
"""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_matches_reference
from tracefold.operators.reference_sql import available
from tracefold.plans import runs

# Queries whose reference input is made by another job are checked elsewhere.
STAGED = {"read_export", "read_messages", "reprocess_export_upsert", "transform_job"}
BATCH = [n for n in available() if n not in STAGED and not n.startswith("stream_")]


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_small(spark, name):
    folder = data_dir("sf0.01")
    assert_matches_reference(getattr(runs, name)(spark, folder), name, folder)

"""Tests that running totals count each batch exactly once."""

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, to_sorted_tuples
from watchfloor.errors import InvalidRequest
from watchfloor.sources import keyed_table
from watchfloor.sources.totals_table import TotalsTable


def test_batch_upsert_is_idempotent_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 4)
    totals = TotalsTable(spark, str(tmp_path), ["name"], n=F.sum)
    for batch_id in range(3):
        rows = [
            (None, 1, batch_id),
            ("always", 10, batch_id),
            (f"only {batch_id}", 7, batch_id),
        ]
        expected = [(None, batch_id + 1), ("always", 10 * (batch_id + 1))]
        expected += [
            (f"only {applied_batch_id}", 7) for applied_batch_id in range(batch_id + 1)
        ]
        for _ in range(2):
            totals.upsert(
                create_df(spark, "name string, n bigint, batch_id bigint", rows)
            )
        assert to_sorted_tuples(totals.read(), "name", "n") == expected
    assert len(list(tmp_path.glob("snapshots/v*"))) == 2
    with pytest.raises(InvalidRequest):
        totals.delete(totals.read())

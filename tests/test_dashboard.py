"""Refreshing the dashboard: repeats, days left out, stops and unusable records."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, bag
from portlens.plans.movements import port_day_movements
from portlens.sources.tables import read_arrivals
from portlens.streaming.dashboard import Dashboard, UnplacedRecords, added_day

DAY = datetime.date(2016, 6, 30)


def test_refreshes_add_up_and_repeat(spark, data_root, scratch_dir):
    arrivals = read_arrivals(spark, str(data_root / "odd"))
    board = Dashboard(spark, scratch_dir)
    first = board.refresh(arrivals, DAY).collect()
    kept = board.table.read().collect()
    assert_same_rows(kept, port_day_movements(arrivals.where(added_day() <= F.lit(DAY))).collect())
    again = Dashboard(spark, scratch_dir)  # as a new run would
    assert bag(again.refresh(arrivals, DAY).collect()) == bag(first) and bag(again.table.read().collect()) == bag(kept)
    later = DAY + datetime.timedelta(days=5)  # four days were left out
    again.refresh(arrivals, later)
    assert_same_rows(again.table.read().collect(), port_day_movements(arrivals.where(added_day() <= F.lit(later))).collect())
    assert [r.refresh_day for r in again.checks.read().orderBy("refresh_day").collect()] == [DAY, later]
    with pytest.raises(ValueError, match="already holds"):
        again.refresh(arrivals, DAY + datetime.timedelta(days=1))


def test_a_stopped_refresh_changes_nothing(spark, data_root, scratch_dir, monkeypatch):
    arrivals = read_arrivals(spark, str(data_root / "sf0.001"))
    board = Dashboard(spark, scratch_dir)
    board.refresh(arrivals, DAY)
    before, next_day = board.table.read().collect(), DAY + datetime.timedelta(days=1)
    bad = arrivals.withColumn("cicid", F.when(added_day() != F.lit(next_day), F.col("cicid")))
    with pytest.raises(UnplacedRecords):
        board.refresh(bad, next_day)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(board.table, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        board.refresh(arrivals, next_day)
    assert bag(Dashboard(spark, scratch_dir).table.read().collect()) == bag(before)
    board = Dashboard(spark, scratch_dir)
    board.refresh(arrivals, next_day)
    assert_same_rows(board.table.read().collect(), port_day_movements(arrivals.where(added_day() <= F.lit(next_day))).collect())
    assert board.checks.read().count() == 2

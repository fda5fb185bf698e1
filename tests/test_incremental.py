"""Incremental jobs resume after a stop without losing or doubling rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from portlens.operators.cleaning import clean_travellers
from portlens.plans import lake_jobs
from portlens.schemas import INVALID_ORIGIN_CODES
from portlens.plans.audits import late_row_lags
from portlens.sources.lake import RERUN, read_travellers, write_table, write_travellers
from portlens.sources.tables import read_arrivals
from portlens.streaming.snapshots import SnapshotTable
from portlens.streaming import daily_counts, monthly_load, port_profile, travellers


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split_into_files(spark, folder, out, pieces=6):
    # Arrival rows re-cut into several files at random, so copies of a record
    # can reach the stream in different micro-batches.
    arrivals = read_arrivals(spark, folder)
    numbered = arrivals.withColumn("_piece", (F.rand(7) * pieces).cast("int"))
    numbered.repartition(pieces, "_piece").drop("_piece").write.parquet(out)
    return out


def test_resumed_monthly_load_equals_one_build(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    arrivals = read_arrivals(spark, folder)
    table, log = str(tmp_path / "t"), str(tmp_path / "log")
    assert monthly_load.load_year(spark, arrivals, 2016, table, log, stop_after=4) == 4
    # A stop after the fifth file's data but before its log row: it is reloaded, not doubled.
    fifth = "i94_may16_sub.sas7bdat"
    write_travellers(clean_travellers(arrivals.where(F.col("source_file") == fifth)), table, fifth, RERUN)
    assert monthly_load.load_year(spark, arrivals, 2016, table, log) == 8
    assert monthly_load.load_year(spark, arrivals, 2016, table, log) == 0
    expected = duck(folder).sql(lake_jobs.BUILD_TRAVELLERS_SQL).fetchall()
    assert_same_rows(read_travellers(spark, table).collect(), expected)


def test_port_profile_upserts_are_idempotent(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    arrivals = read_arrivals(spark, folder)
    store = port_profile.PortProfileStore(spark, str(tmp_path / "store"))
    names = port_profile.deliveries(arrivals)
    random.Random(3).shuffle(names)
    for name in names:
        assert store.merge_delivery(arrivals.where(F.col("source_file") == name), name)
    assert not store.merge_delivery(arrivals.where(F.col("source_file") == names[0]), names[0])
    expected = duck(folder).sql(port_profile.UPSERTED_PORT_PROFILE_SQL).fetchall()
    assert_same_rows(store.read().collect(), expected)


def test_streamed_load_and_counts_survive_restart(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    source = _split_into_files(spark, folder, str(tmp_path / "in"))
    travellers.run_travellers_stream(
        spark, source, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"), max_files_per_trigger=2
    )
    travellers.run_travellers_stream(spark, source, str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"))
    con = duck(folder)
    assert_same_rows(
        read_travellers(spark, str(tmp_path / "t")).collect(), con.sql(travellers.STREAMED_TRAVELLERS_SQL).fetchall()
    )
    quarantine = spark.read.parquet(str(tmp_path / "q"))
    reasons = {r["reason"]: r["n"] for r in quarantine.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    funnel = con.sql(
        "SELECT count(*) FILTER (WHERE i94cit IS NULL), count(*) FILTER (WHERE i94cit IN (SELECT unnest(?))),"
        " count(*) FILTER (WHERE i94cit IS NOT NULL AND NOT i94cit IN (SELECT unnest(?)) AND i94bir IS NULL)"
        " FROM arrivals WHERE i94visa = 1",
        params=[[float(c) for c in INVALID_ORIGIN_CODES]] * 2,
    ).fetchall()[0]
    assert (reasons.get("null_origin", 0), reasons.get("invalid_origin", 0), reasons.get("null_age", 0)) == funnel

    table = daily_counts.run_daily_counts(
        spark, source, str(tmp_path / "daily"), str(tmp_path / "ck_daily"), max_files_per_trigger=2
    )
    first = _bag(table.read())
    table = daily_counts.run_daily_counts(spark, source, str(tmp_path / "daily"), str(tmp_path / "ck_daily"))
    assert _bag(table.read()) == first
    assert_same_rows(table.read().collect(), con.sql(daily_counts.DAILY_COUNTS_SQL).fetchall())


def test_daily_counts_survive_a_stop_right_after_a_commit(spark, data_root, tmp_path, monkeypatch):
    folder = str(data_root / "sf0.001")
    source = _split_into_files(spark, folder, str(tmp_path / "in"))
    run = lambda **more: daily_counts.run_daily_counts(spark, source, str(tmp_path / "daily"), str(tmp_path / "ck"), **more)
    commit = SnapshotTable.commit

    def stop_after_second(self, rows, label):
        commit(self, rows, label)
        if label.endswith("-1"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "commit", stop_after_second)
        with pytest.raises(Exception, match="stopped"):
            run(max_files_per_trigger=2)
    assert_same_rows(run().read().collect(), duck(folder).sql(daily_counts.DAILY_COUNTS_SQL).fetchall())
    with pytest.raises(ValueError, match="another checkpoint"):
        daily_counts.run_daily_counts(spark, source, str(tmp_path / "daily"), str(tmp_path / "other"))


def test_all_writers_share_the_travellers_table(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    arrivals, table = read_arrivals(spark, folder), str(tmp_path / "t")
    rows = lambda: read_travellers(spark, table).count()
    lake_jobs.write_yearly_travellers(arrivals, 2016, table)
    year = rows()
    # The next year's files, made up from the same rows: January's hold some of 2016.
    later = arrivals.withColumns({"source_file": F.replace("source_file", F.lit("16_"), F.lit("17_")), "i94yr": F.col("i94yr") + F.when(F.col("i94yr") == 2016, 1).otherwise(1)})
    for _ in range(2):
        lake_jobs.write_yearly_travellers(later, 2017, table, RERUN)
        assert rows() == 2 * year
    source = _split_into_files(spark, folder, str(tmp_path / "in"))
    travellers.run_travellers_stream(spark, source, table, str(tmp_path / "q"), str(tmp_path / "ck"), max_files_per_trigger=2)
    streamed = duck(folder).sql(f"SELECT count(*) FROM ({travellers.STREAMED_TRAVELLERS_SQL})").fetchall()[0][0]
    assert rows() == 2 * year + streamed
    monthly_load.load_year(spark, arrivals, 2016, table, str(tmp_path / "log"))
    assert rows() == 3 * year + streamed
    lake_jobs.write_yearly_travellers(arrivals, 2016, table)
    assert rows() == 4 * year + streamed


def test_failed_replacement_of_a_dimension_keeps_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "cities")
    write_table(spark.range(100), path, RERUN)
    failing = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="broken"):
        write_table(failing, path, RERUN)
    assert spark.read.parquet(path).count() == 100
    write_table(spark.range(7), path, RERUN)
    assert spark.read.parquet(path).count() == 7


def test_unreadable_date_gives_no_lag(spark, data_root):
    arrivals = read_arrivals(spark, str(data_root / "sf0.001"))
    lags = late_row_lags(arrivals.withColumn("dtadfile", F.lit("2016-99-99"))).collect()  # made up for the test
    assert lags and all(r["lag_weeks"] is None for r in lags)

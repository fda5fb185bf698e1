"""Lake writes: append doubles, rerun replaces, create-once refuses, partitions keep their text."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from portlens.operators.cleaning import clean_travellers
from portlens.plans import lake_jobs
from portlens.schemas import TRAVELLERS_SCHEMA
from portlens.sources.arrivals import MissingDeliveryError, monthly_ingest
from portlens.sources.lake import APPEND, CREATE, RERUN, read_travellers, write_travellers
from portlens.sources.tables import read_arrivals


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def travellers(spark, data_root):
    cached = clean_travellers(read_arrivals(spark, str(data_root / "sf0.001"))).cache()
    yield cached
    cached.unpersist()


def test_append_twice_doubles_and_rerun_does_not(spark, travellers, tmp_path):
    once = _bag(travellers)
    appended = str(tmp_path / "appended")
    write_travellers(travellers, appended, "all", APPEND)
    write_travellers(travellers, appended, "all", APPEND)
    assert _bag(read_travellers(spark, appended)) == Counter({k: 2 * v for k, v in once.items()})

    rerun = str(tmp_path / "rerun")
    write_travellers(travellers.where(F.col("month") <= 6), rerun, "all", RERUN)
    write_travellers(travellers, rerun, "all", RERUN)
    assert _bag(read_travellers(spark, rerun)) == once


def test_create_once_refuses_second_write(spark, travellers, tmp_path):
    path = str(tmp_path / "created")
    write_travellers(travellers, path, "all", CREATE)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write_travellers(travellers, path, "all", CREATE)
    assert _bag(read_travellers(spark, path)) == _bag(travellers)


def test_partition_values_keep_their_text(spark, tmp_path):
    rows = [(1, 2016, 1, "007", 101, 30, "M"), (2, 2016, 1, "012", 102, 40, None), (3, 2016, 2, None, 103, 50, "F")]
    df = spark.createDataFrame(rows, TRAVELLERS_SCHEMA)
    path = str(tmp_path / "codes")
    write_travellers(df, path, "all", CREATE)
    back = read_travellers(spark, path)
    assert back.schema == TRAVELLERS_SCHEMA
    assert sorted(back.collect(), key=lambda r: r["cicid"]) == sorted(df.collect(), key=lambda r: r["cicid"])


def test_port_and_year_filters_prune_folders(spark, travellers, tmp_path):
    path = str(tmp_path / "pruned")
    write_travellers(travellers, path, "all", CREATE)
    port = lake_jobs.busiest_port(travellers)
    selected = lake_jobs.travellers_of(spark, path, port, 2016)
    plan = selected._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(port" in plan and "year" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert _bag(selected) == _bag(travellers.where((F.col("port") == port) & (F.col("year") == 2016)))


def test_missing_month_fails(spark, data_root):
    arrivals = read_arrivals(spark, str(data_root / "sf0.001"))
    without_march = arrivals.where(F.col("source_file") != "i94_mar16_sub.sas7bdat")
    with pytest.raises(MissingDeliveryError, match="i94_mar16_sub"):
        monthly_ingest(without_march, 2016)
    with pytest.raises(MissingDeliveryError):
        monthly_ingest(arrivals, 2015)


def test_rerun_leaves_nothing_of_partitions_that_are_gone(spark, scratch_dir):
    from portlens.sources.lake import RERUN, read_travellers, write_travellers

    path = f"{scratch_dir}/travellers"
    row = lambda port, year: (1, year, 5, port, 209, 40, None)
    table = lambda *keys: spark.createDataFrame([tuple(dict(zip(("cicid", "year", "month", "port", "origin", "age", "gender"), row(*k)))[f] for f in TRAVELLERS_SCHEMA.names) for k in keys], TRAVELLERS_SCHEMA)
    kept = lambda: sorted((str(r.port), r.year) for r in read_travellers(spark, path).collect())
    write_travellers(table(("NYC", 2016), ("LAX", 2016), (None, 2016), ("NYC", 2015)), path, "may", RERUN)
    write_travellers(table(("LAX", 2016)), path, "june", RERUN)
    write_travellers(table(("NYC", 2016)), path, "may", RERUN)
    assert kept() == [("LAX", 2016), ("NYC", 2016)]
    write_travellers(table(("NYC", 2016), ("LAX", 2016)), path, "may", RERUN)
    assert kept() == [("LAX", 2016), ("LAX", 2016), ("NYC", 2016)]

"""Python extension points agree with the built-in forms; monthly files stack by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portlens.functions.columns import region_code
from portlens.functions.python import herfindahl_udf, region_code_udf
from portlens.operators.stats import herfindahl
from portlens.plans.analysis import feature_vectors, pack_features
from portlens.schemas import FEATURES
from portlens.sources.arrivals import read_monthly_projected
from portlens.sources.tables import read_arrivals


def test_region_code_udf_agrees_with_builtin(spark, data_root):
    sheet = spark.read.parquet(str(data_root / "odd" / "airport_codes.parquet"))
    extra = spark.createDataFrame([("US-",), ("US",), (None,), ("ZZ-U-A",), ("",)], "iso_region string")
    df = sheet.select("iso_region").unionByName(extra)
    rows = df.select(region_code("iso_region").alias("a"), region_code_udf("iso_region").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


def test_herfindahl_udf_agrees_with_builtin(spark):
    df = spark.createDataFrame(
        [("a", 2), ("a", 1), ("a", 1), ("b", 0), ("c", 1), ("c", None), ("d", 50000), ("d", 50000)], "g string, n long"
    )
    native = {r["g"]: r["h"] for r in df.groupBy("g").agg(herfindahl("n").alias("h")).collect()}
    python = {r["g"]: r["h"] for r in df.groupBy("g").agg(herfindahl_udf("n").alias("h")).collect()}
    assert native.keys() == python.keys()
    for g, value in native.items():
        if value is None:
            assert python[g] is None
        else:
            assert python[g] == pytest.approx(value)


def test_feature_vectors_for_ml(spark):
    df = spark.createDataFrame([("P", "C", "S", 0.5, 30.0, 4, 0.375, 30)], ["port", "city", "state", *FEATURES])
    row = feature_vectors(pack_features(df)).first()
    assert list(row["features"]) == [0.5, 30.0, 4.0, 0.375, 30.0]


def test_monthly_files_stack_by_name(spark, data_root, tmp_path):
    arrivals = read_arrivals(spark, str(data_root / "sf0.001"))
    names = [r[0] for r in arrivals.select("source_file").distinct().collect()]
    for i, name in enumerate(sorted(names)):
        month = arrivals.where(F.col("source_file") == name).drop("source_file")
        if i % 2:
            month = month.select(*reversed(month.columns)).withColumn("extra", F.lit(i))
        month.write.parquet(str(tmp_path / name))
    stacked = read_monthly_projected(spark, str(tmp_path), 2016)
    cols = list(stacked.columns)
    assert sorted(map(tuple, stacked.collect()), key=repr) == sorted(map(tuple, arrivals.select(*cols).collect()), key=repr)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_monthly_projected(spark, str(tmp_path), 2015).count()


def test_file_locations_and_missing_files(tmp_path):
    import pyarrow.fs as pafs

    from portlens.sources.arrivals import MissingDeliveryError, require_files
    from portlens.sources.sas import arrow_location

    present = tmp_path / "i94_jan16_sub.sas7bdat"
    present.write_bytes(b"x")
    for uri in (str(present), f"file:{present}", f"file://{present}"):
        fs, inner = arrow_location(uri)
        assert isinstance(fs, pafs.LocalFileSystem) and inner == str(present)
    require_files([str(present), f"file:{present}"])
    with pytest.raises(MissingDeliveryError, match="i94_feb16_sub"):
        require_files([str(present), str(tmp_path / "i94_feb16_sub.sas7bdat")])

"""Decoding statistical-package files (SAS7BDAT or SAS transport) on the cluster, one task per file.

The monthly arrival deliveries come as SAS files, which cannot be split: a
file is decoded front to back by one task. Spark distributes the files, one
partition each; inside its task a file is opened through the Arrow file
system layer (local, HDFS, S3, GCS URIs) and decoded in chunks by pandas, so
memory holds one chunk at a time, not the whole file. Each chunk is typed to
the requested schema and streamed back as Arrow batches.

SAS stores every number as a double and text as fixed-width blank-padded
strings with no NULL; blank text becomes NULL here, as SAS treats it as
missing.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType



def arrow_location(path: str):
    """The Arrow file system and inner path of a local path or Hadoop-style URI."""
    import pyarrow.fs as pafs

    if path.startswith(("s3a://", "s3n://")):
        path = "s3://" + path.split("://", 1)[1]
    elif path.startswith("file:") and not path.startswith("file://"):
        path = path[len("file:"):]
    return pafs.FileSystem.from_uri(path)


def _open(path: str):
    fs, inner = arrow_location(path)
    return fs.open_input_file(inner)


def _typed(chunk: pd.DataFrame, schema: StructType, source: str) -> pd.DataFrame:
    lower = {c.lower(): c for c in chunk.columns}
    missing = [f.name for f in schema.fields if f.name != "source_file" and f.name.lower() not in lower]
    if missing:
        raise ValueError(f"{source} lacks {', '.join(missing)}")
    out = {}
    for field in schema.fields:
        if field.name == "source_file":
            out[field.name] = pd.Series([source] * len(chunk), chunk.index, dtype=object)
            continue
        values = chunk[lower[field.name.lower()]]
        if isinstance(field.dataType, StringType):
            text = values.astype("string").str.rstrip()
            out[field.name] = text.mask(text == "").astype(object).where(text.notna() & (text != ""), None)
        else:
            out[field.name] = pd.to_numeric(values, errors="coerce").astype("float64")
    return pd.DataFrame(out)


def _decoder(schema: StructType, encoding: str, chunk_rows: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                source = posixpath.basename(path)
                with _open(path) as handle:
                    reader = pd.read_sas(handle, format="sas7bdat", encoding=encoding, chunksize=chunk_rows)
                    with reader:
                        for chunk in reader:
                            yield _typed(chunk, schema, source)

    return decode


def decode_sas_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    encoding: str = "ISO-8859-1",
    chunk_rows: int = 10_000,
) -> DataFrame:
    """Decode SAS files into a typed DataFrame: one partition (task) per file.

    ``schema`` names the wanted variables (matched case-insensitively) with their
    types; a ``source_file`` field receives the file name. A file that lacks a wanted
    variable fails the run with an error that names both.
    """
    paths = list(paths)
    if not paths:
        return spark.createDataFrame([], schema)
    # Ship this module's decoding functions with the task, so executors need
    # pandas and pyarrow but not this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartitionByRange(len(paths), "path")
    return listing.mapInPandas(_decoder(schema, encoding, chunk_rows), schema)


def sas_schema(columns: Sequence[tuple[str, str]], with_source: bool = True) -> StructType:
    """Schema of SAS variables given as (name, 'double' | 'string') pairs, plus ``source_file``."""
    types = {"double": DoubleType(), "string": StringType()}
    fields = [StructField(name, types[kind]) for name, kind in columns]
    if with_source:
        fields.append(StructField("source_file", StringType()))
    return StructType(fields)

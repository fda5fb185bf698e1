"""Cut a corpus into contiguous shards whose largest one is as small as possible.

Documents with equal texts must stay together, so the unit of assignment is a
block: all documents whose text hashes to the same of ``BLOCKS`` values. Blocks
have a fixed order. The smallest capacity with which a greedy walk over them
needs no more than the wanted number of shards is found by binary search; the
same walk then places the cuts. The walk sees one size per block, however many
documents there are, and everything else is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlens.session import shared_dir

#: Ordered atoms of the partition; also bounds what the driver sees (one number each).
BLOCKS = 1 << 16
#: Per shard, slots are dealt out in so many independent runs.
RUNS = 1024


def greedy_cuts(sizes: Sequence[int], capacity: int) -> list[int]:
    """Positions at which a new shard begins when each takes all that still fits."""
    cuts, filled = [], 0
    for at, size in enumerate(sizes):
        if filled + size > capacity and filled:
            cuts.append(at)
            filled = 0
        filled += size
    return cuts


def minimax_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Cut ordered sizes into at most ``shards`` runs whose largest sum is minimal.

    No sizes give no cuts. Fewer sizes than shards leave the last shards empty.
    """
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(sizes, low)


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Assign every row a shard and a gapless slot in it; equal texts share a shard.

    Returns ``id_column``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` and ``slot``. A NULL text counts as an empty one; repeated rows
    each get a slot of their own; an empty table gives no rows; other columns
    are not read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BLOCKS)).cast("int").alias("block"),
    ).checkpoint()
    blocks = placed.groupBy("block").agg(F.sum("size").alias("size")).orderBy("block").collect()
    starts = [blocks[at].block for at in minimax_cuts([b.size for b in blocks], shards)]
    shard = sum((F.when(F.col("block") >= start, 1).otherwise(0) for start in starts), F.lit(0)).cast("int")
    placed = placed.select("id", "size", "text_crc32", shard.alias("shard"), F.pmod(F.xxhash64("id"), F.lit(RUNS)).alias("run"))
    # At most shards x RUNS rows: the number of slots before each run.
    before = placed.groupBy("shard", "run").agg(F.count("*").alias("rows")).select(
        "shard", "run", (F.sum("rows").over(Window.partitionBy("shard").orderBy("run")) - F.col("rows")).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "text_crc32", "size"))
    return placed.join(F.broadcast(before), ["shard", "run"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + within - 1).alias("slot")
    )

"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are laid along a Hilbert curve within their label and packed into blocks
of neighbours, written as Parquet. Each block carries a zone map: the least and
greatest value of every dimension. Interval arithmetic on a zone map bounds the
scores of a whole block, so an anchor opens only blocks that can hold one of its
best positives, and each positive's window of scores only blocks that can hold
one of its best negatives.

Anchors are packed too. A pair of packs is one row of a join and one matrix
product, so no task and no row grows with the input. Zone maps are compared page
by page, anchors with one page at a time; nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlens.session import new_work_dir

#: Vectors in a block, anchors in a pack, and zone maps in a page.
BLOCK_ROWS, PACK_ROWS, PAGE_ROWS = 2048, 512, 1024
#: Bits of each dimension on the curve.
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of integer ``cells`` (below ``2**bits``) on the Hilbert curve, as big-endian bytes."""
    x = cells.T.astype(np.uint32).copy()
    top = np.uint32(1 << (bits - 1))
    q = top
    while q > 1:  # undo the curve's turns, from the coarsest cells to the finest
        low = np.uint32(q - 1)
        for axis in x:
            flip = axis & q != 0
            swap = np.where(flip, np.uint32(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
        q >>= np.uint32(1)
    for k in range(1, len(x)):  # Gray code
        x[k] ^= x[k - 1]
    turn, q = np.zeros(x.shape[1], np.uint32), top
    while q > 1:
        turn ^= np.where(x[-1] & q != 0, np.uint32(q - 1), np.uint32(0))
        q >>= np.uint32(1)
    x ^= turn
    planes = [(axis >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1) for axis in x]
    return np.packbits(np.array(planes, np.uint8).T, axis=1)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high`` (a row a block)."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def best_of_rows(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest finite scores of each row, the first columns where scores tie."""
    ranked = scores * scores.shape[1] - np.arange(scores.shape[1])  # whole numbers: ties part, nothing else moves
    k = min(k, scores.shape[1])
    columns = np.argpartition(-ranked, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(scores)), k)
    columns = columns.ravel()
    found = np.isfinite(scores[rows, columns])
    return rows[found], columns[found]


def nth_highest(bounds: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """A score that at least ``n`` vectors reach, by the lower ``bounds`` of their blocks, for each row."""
    order = np.argsort(-bounds, axis=1)
    reached = np.cumsum(np.take_along_axis(np.broadcast_to(sizes, bounds.shape), order, axis=1), axis=1) >= n
    at = order[np.arange(len(order)), reached.argmax(axis=1)]
    return np.where(reached.any(axis=1), bounds[np.arange(len(order)), at], -np.inf)


def write_blocks(rows: DataFrame, width: int, scale: float, size: int, path: str) -> DataFrame:
    """Pack ``rows`` (``id``, ``label``, ``vector``) into blocks of ``size`` neighbours with zone maps; returns them as read back."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, vectors = np.zeros((batch.num_rows, width)), batch.column(2)
            values[np.arange(width) < vectors.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
            # Cells cover three times the usual value of a unit vector's dimension; what lies outside joins the outermost.
            cells = np.clip(np.floor((values * np.sqrt(width) / 6 + 0.5) * 2**CURVE_BITS), 0, 2**CURVE_BITS - 1)
            places = pa.array([key.tobytes() for key in hilbert_keys(cells, CURVE_BITS)], pa.binary())
            whole = pa.array([row.tobytes() for row in np.floor(values * scale)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), places, whole], ["id", "label", "place", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, held = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            for own, label, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if held and (label != held[0][1] or len(held) == size):
                    yield as_block((part << 32) + made, held)
                    made, held = made + 1, []
                held.append((own, label, vector))
        if held:
            yield as_block((part << 32) + made, held)

    def as_block(number: int, held: list[tuple]) -> pa.RecordBatch:
        ids, labels, vectors = zip(*sorted(held), strict=True)
        values = np.frombuffer(b"".join(vectors)).reshape(-1, width)
        columns = [number, labels[0], len(ids), np.array(ids, np.int64).tobytes(), values.tobytes(), values.min(0).tobytes(), values.max(0).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["block", "label", "n", "ids", "vectors", "low", "high"])

    placed = rows.mapInArrow(place, "id bigint, label bigint, place binary, vector binary")
    ordered = placed.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    schema = "block bigint, label bigint, n bigint, ids binary, vectors binary, low binary, high binary"
    ordered.mapInArrow(pack, schema).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def numbers(value: pa.Scalar, width: int = 0) -> np.ndarray:
    """The 64-bit floats (by rows of ``width``) or, without a width, integers of a binary value."""
    return np.frombuffer(value.as_buffer(), np.float64).reshape(-1, width) if width else np.frombuffer(value.as_buffer(), np.int64)


def search_blocks(packs: DataFrame, blocks: DataFrame, width: int, choose: Callable, search: Callable, found: str) -> DataFrame:
    """Let each pack search the blocks that its anchors can't rule out.

    ``choose(pack, labels, sizes, least, greatest)`` sees the score bounds of a
    page of blocks and says which ones to open. ``search(pack, block, scores)``
    returns arrays for the columns of ``found``, one row a vector found.
    """
    names = packs.columns

    def choose_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pack, zones = {name: batch.column(name)[i] for name in names}, batch.column("zones")[i].values
                low, high = (np.frombuffer(b"".join(zones.field(k).to_pylist())).reshape(-1, width) for k in ("low", "high"))
                labels, sizes = (zones.field(k).to_numpy(zero_copy_only=False) for k in ("label", "n"))
                opened = choose(pack, labels, sizes, *score_bounds(numbers(pack["vectors"], width), low, high))
                chosen = zones.field("block").filter(pa.array(opened))
                yield pa.RecordBatch.from_arrays([pa.array([pack["pack"].as_py()] * len(chosen), pa.int64()), chosen], ["pack", "block"])

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                arrays = search(row, numbers(row["block_ids"]), numbers(row["vectors"], width) @ numbers(row["block_vectors"], width).T)
                arrays = [pa.array(a.astype(np.int64)) for a in arrays]
                yield pa.RecordBatch.from_arrays([pa.array([row["pack"].as_py()] * len(arrays[0]), pa.int64()), *arrays], ["pack", *found.split()])

    pages = -(-blocks.count() // PAGE_ROWS)  # counted from the files' footers
    zones = blocks.select(F.pmod(F.hash("block"), F.lit(max(pages, 1))).alias("page"), F.struct("block", "label", "n", "low", "high").alias("zone"))
    zones = zones.groupBy("page").agg(F.collect_list("zone").alias("zones"))
    met = packs.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(max(pages, 1) - 1)))).join(zones, "page")
    opened = met.select(*names, "zones").mapInArrow(choose_all, "pack bigint, block bigint")
    contents = blocks.select("block", F.col("ids").alias("block_ids"), F.col("vectors").alias("block_vectors"))
    pairs = opened.join(packs, "pack").join(contents, "block")
    return pairs.mapInArrow(search_all, ", ".join(f"{name} bigint" for name in ["pack", *found.split()]))


def first_ranks(rows: DataFrame, keys: list[str], score: str, number: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest scores, ties by smaller number, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), number)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, scale: float = 256, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Hard negatives for each positive of each anchor: the best rows of another label within a window of scores.

    A score is the inner product with the anchor, of vectors multiplied by
    ``scale`` and rounded down. An anchor's positives are its ``n_positives``
    highest-scoring other rows of the same label. A positive's negatives are the
    ``n_negatives`` highest-scoring rows of other labels that score no more than
    the positive and at least ``least_percent`` of it. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Pairs without a negative have no row.

    Rows whose id, label, vector or a component is NULL, or with a component that
    is not finite, take no part; NULL in ``is_anchor`` means no. Shorter vectors
    are filled up with zeros. Rows with an anchor's id are not its positives; an
    anchor that is repeated is answered each time. An empty table gives no rows.
    Scores are exact up to 2**41.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    width = max(usable.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    folder = new_work_dir(rows.sparkSession, "hard-negatives")
    blocks = write_blocks(usable.drop("asks"), width, scale, BLOCK_ROWS, f"{folder}/blocks")
    packs = write_blocks(usable.where("asks").drop("asks"), width, scale, PACK_ROWS, f"{folder}/anchors")
    packs = packs.select(F.col("block").alias("pack"), "label", "ids", "vectors")

    def may_hold_positives(pack: dict, labels: np.ndarray, sizes: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        own = labels == pack["label"].as_py()
        enough = nth_highest(np.where(own, least, -np.inf), np.where(own, sizes, 0), n_positives + 1)  # the anchor may be one
        return own & (greatest >= enough[:, None]).any(axis=0)

    def find_positives(pack: dict, ids: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
        anchors = numbers(pack["ids"])
        at, column = best_of_rows(np.where(anchors[:, None] == ids, -np.inf, scores), n_positives)
        return [at, ids[column], scores[at, column]]

    def may_hold_negatives(pack: dict, labels: np.ndarray, sizes: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        other, windows = labels != pack["label"].as_py(), pack["windows"].values
        at, top = (windows.field(k).to_numpy(zero_copy_only=False) for k in ("at", "positive_score"))
        least, greatest, top = least[at], greatest[at], top[:, None]
        inside = other & (100 * least >= least_percent * top) & (greatest <= top)
        enough = nth_highest(np.where(inside, least, -np.inf), np.where(inside, sizes, 0), n_negatives)
        return other & ((least <= top) & (100 * greatest >= least_percent * top) & (greatest >= enough[:, None])).any(axis=0)

    def find_negatives(pack: dict, ids: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
        windows = pack["windows"].values
        at, positive, top = (windows.field(k).to_numpy(zero_copy_only=False) for k in ("at", "positive_id", "positive_score"))
        scores, limit = scores[at], top[:, None]
        window, column = best_of_rows(np.where((scores <= limit) & (100 * scores >= least_percent * limit), scores, -np.inf), n_negatives)
        return [numbers(pack["ids"])[at[window]], at[window], positive[window], top[window], ids[column], scores[window, column]]

    positives = search_blocks(packs, blocks, width, may_hold_positives, find_positives, "at positive_id positive_score")
    positives = first_ranks(positives, ["pack", "at"], "positive_score", "positive_id", n_positives)
    windows = positives.groupBy("pack").agg(F.collect_list(F.struct("at", "positive_id", "positive_score")).alias("windows"))
    path = f"{folder}/windows"
    packs.join(windows, "pack").write.parquet(path)
    packs = rows.sparkSession.read.parquet(path)
    found = search_blocks(packs, blocks, width, may_hold_negatives, find_negatives, "anchor_id at positive_id positive_score negative_id negative_score")
    best = first_ranks(found, ["pack", "at", "positive_id"], "negative_score", "negative_id", n_negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

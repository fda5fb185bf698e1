"""Fingerprints that texts with a common part share in part, wherever it lies in them.

A text is parsed level by level. On each level a deterministic coin toss gives
every symbol a small label that depends on it and the symbol before; repeated
tosses shrink the labels until a largest one stands every few symbols. Phrases
begin there, and a phrase's hash is its name and a symbol of the next level.
Where a phrase ends depends on its surroundings only, so equal passages are cut
alike inside and get equal names, whatever stands before them.

The fingerprint keeps the smallest of the names of two levels, phrases of about
12 and 50 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.llm.word_arrays import SEGMENT_BYTES, mix, run_hashes, text_bytes

LEVELS = 3
KEPT_LEVELS = (2, 3)
NAMES = 64
#: Tosses after which labels of 64-bit symbols are below 8.
TOSSES = 3
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_TOSS = np.array([[2 * ((a ^ b) & -(a ^ b)).bit_length() + (b >> max(((a ^ b) & -(a ^ b)).bit_length() - 1, 0) & 1) for b in range(256)] for a in range(256)], np.uint8)


def toss(symbols: np.ndarray) -> np.ndarray:
    """Label each symbol by the lowest bit in which it differs from the one before, and that bit's value."""
    if symbols.dtype == np.uint8:
        return np.append(symbols[:1] & 1, _BYTE_TOSS[symbols[:-1], symbols[1:]])
    other = symbols[:-1] ^ symbols[1:]
    place = np.bitwise_count((other & (~other + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
    bit = (symbols[1:] >> place) & np.uint64(1)
    return np.append(np.zeros(1, np.uint8), (2 * place + bit).astype(np.uint8))


def phrase_starts(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where phrases begin; every text that is not empty begins with one."""
    edge = np.zeros(len(symbols) + 1, bool)
    edge[bounds] = True
    new = edge[:-1].copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)  # a run of equal symbols counts as one, so neighbours differ
    first = np.flatnonzero(edge[at])
    labels = symbols[at]
    for _ in range(TOSSES):
        labels = toss(labels)
        labels[first] = 0  # a text's first symbol has none before it
    higher = np.append(True, labels[1:] > labels[:-1])
    lower_next = np.append(labels[:-1] >= labels[1:], True)
    lower_next[first[1:] - 1] = True
    peak = higher & lower_next
    peak[first] = True
    return at[peak]


def parse(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level, the phrase names of all texts in a row and the texts' bounds."""
    data, bounds = text_bytes(texts)
    symbols = data
    for level in range(LEVELS):
        if not len(symbols):
            yield np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
            continue
        starts = phrase_starts(symbols, bounds)
        values = symbols if level else _SYMBOLS[symbols]
        names = run_hashes(values, starts, np.append(starts[1:], len(symbols)))
        bounds = np.searchsorted(starts, bounds)
        symbols = names
        yield names, bounds


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The up to ``NAMES`` smallest 32-bit phrase names of each text, in order."""
    out: list[np.ndarray] = []
    sizes = np.diff(text_bytes(texts)[1])
    ends, first = np.cumsum(sizes), 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SEGMENT_BYTES, "right")))
        kept = [level for k, level in enumerate(parse(texts.slice(first, last - first)), 1) if k in KEPT_LEVELS]
        owner = np.concatenate([np.repeat(np.arange(last - first), np.diff(b)) for _, b in kept]).astype(np.uint64)
        names = np.concatenate([mix(n) >> np.uint64(32) for n, _ in kept])
        both = np.unique((owner << np.uint64(32)) | names)
        at = np.searchsorted(both >> np.uint64(32), np.arange(last - first + 1, dtype=np.uint64))
        low = both.astype(np.uint32)
        out += [low[a : min(b, a + NAMES)] for a, b in zip(at[:-1], at[1:], strict=True)]
        first = last
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common: 1 for equal ones."""
    union = np.union1d(a, b)[:NAMES]
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union) if len(union) else 1.0


def spell(sketch: np.ndarray) -> str:
    """A fingerprint as text: its names in hexadecimal."""
    return sketch.astype(">u4").tobytes().hex()


def _part_of(column: Column, edges: list) -> Column:
    """How many of the ordered ``edges`` are at or below a value, by binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(column < edges[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(edges))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (``id``, ``text``) dealt by ranges of ids so that each stands before the next smaller id.

    ``part`` groups the rows of a range. Its last row is ``borrowed``: a copy of
    the first row of the range below, or of the very first row after the last.
    Only one id per range passes the driver; there are as many ranges as shuffle
    partitions.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted(set(docs.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    docs = docs.withColumn("part", _part_of(F.col("id"), [int(e) for e in edges]))
    tops = docs.groupBy("part").agg(F.max("id").alias("id")).orderBy("part").collect()
    if not tops:
        return docs.withColumn("borrowed", F.lit(False))
    lenders = {tops[k - 1].id: tops[k].part for k in range(len(tops))}
    lent = F.create_map(*[F.lit(x).cast(kind) for pair in lenders.items() for x, kind in zip(pair, ("bigint", "int"), strict=True)])
    places = F.array(F.struct(F.col("part"), F.lit(False).alias("borrowed")))
    copies = F.array(F.struct(F.col("part"), F.lit(False).alias("borrowed")), F.struct(lent[F.col("id")].alias("part"), F.lit(True).alias("borrowed")))
    docs = docs.select("id", "text", F.explode(F.when(F.col("id").isin(list(lenders)), copies).otherwise(places)).alias("place"))
    return docs.select("id", "text", "place.*").repartition(parts, "part").sortWithinPartitions("part", "borrowed", F.desc("id"))


def compare_neighbours(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text, and its edit: the last third replaced by the start of the next document.

    The next document has the next smaller id; the last one is followed by the
    first. Returns ``id_column``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the text's fingerprint to the
    edited text's (``near_edited``) and to the next document's (``near_next``).

    A NULL text counts as an empty one; two texts without characters are alike.
    Rows with a NULL id have no place in the order and are left out; rows that
    repeat an id follow each other. An empty table gives no rows; other columns
    are not read.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).where("id IS NOT NULL")
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the row before, whose next document is still to come
        for batch in batches:
            ids, texts, parts, borrowed = (batch.column(k).to_pylist() for k in range(4))
            prints = sketches(batch.column(1))
            rows = [*([held] if held else []), *zip(ids, texts, parts, borrowed, prints, strict=True)]
            held = rows[-1]
            pairs = [(a, b) for a, b in zip(rows[:-1], rows[1:], strict=True) if not a[3]]
            edited = [a[1][: len(a[1]) - len(a[1]) // 3] + b[1][: len(a[1]) // 3] for a, b in pairs]
            changed = sketches(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([a[0] for a, _ in pairs], pa.int64()),
                pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([spell(a[4]) for a, _ in pairs], pa.string()),
                pa.array([spell(e) for e in changed], pa.string()),
                pa.array([likeness(a[4], e) for (a, _), e in zip(pairs, changed, strict=True)], pa.float64()),
                pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
            ], names)

    return with_next(docs).select("id", "text", "part", "borrowed").mapInArrow(
        compare, "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ).withColumnRenamed("id", id_column)

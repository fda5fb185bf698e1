"""Remove long strings that occur more than once in a corpus, with suffix arrays of bounded size.

Every string of ``length`` bytes belongs to its least 16-byte gram (by hash), so
equal strings meet wherever they stand. First only the grams travel; those found
once are done with. Then neighbouring strings with the same gram travel together
as one stretch of text, from one of several equal documents; a task sends a
stretch that it sees repeatedly only once, with all its places.

Stretches with the same gram are then searched for equal strings, in blocks of a
few MB. A block's suffixes are sorted one bucket (first byte) at a time: by 32
bytes, then, where those tie, by the ranks of a difference cover. The cover holds
6 of every 31 positions, chosen so that for any two suffixes some shift below 31
takes both to covered positions. Only covered positions are ranked beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.llm.word_arrays import SEGMENT_BYTES, mix, small_batches, text_bytes
from portlens.session import shared_dir

GRAM_BYTES = 16
#: Text that a task holds back to find repeated stretches in, and text sorted at once.
HELD_BYTES, BLOCK_BYTES = 32 << 20, 4 << 20
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])  # their differences are all numbers below 31
_SHIFT = np.array([[next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER) for j in range(PERIOD)] for i in range(PERIOD)])


def sorted_by_words(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in order of the 32 bytes from each on, and which of them differ from the one before.

    ``words`` has the eight bytes from each place on, as a number that sorts like them.
    """
    for k in (24, 16, 8, 0):
        places = places[np.argsort(words[places + k], kind="stable")]
    new = np.ones(len(places), bool)
    new[1:] = False
    for k in (0, 8, 16, 24):
        word = words[places + k]
        new[1:] |= word[1:] != word[:-1]
    return places, new


def stretches(data: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First and last start of neighbouring strings that share their least gram, and the gram's hash.

    ``at`` holds the bounds of the texts in ``data``; no string crosses them.
    """
    place_bits = np.uint64(int(SEGMENT_BYTES + length).bit_length())
    for base in range(0, max(len(data) - length + 1, 0), SEGMENT_BYTES):
        part = np.ascontiguousarray(data[base : base + SEGMENT_BYTES + length - 1])
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).astype(np.uint64)
        hashes = mix(mix(eight[:-8]) + eight[8:])
        best = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
        reach, grams = 1, length - GRAM_BYTES + 1
        while reach < grams:  # doubles the window that `best` is the least of
            step = min(reach, grams - reach)
            best = np.minimum(best[:-step], best[step:])
            reach += step
        least = (best & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
        for end in at[np.searchsorted(at, base, "right") : np.searchsorted(at, base + len(part))] - base:
            least[max(end - length + 1, 0) : end] = -1
        first = np.flatnonzero(np.diff(least, prepend=-2))
        last = np.append(first[1:], len(least)) - 1
        inside = least[first] >= 0
        yield first[inside] + base, last[inside] + base, hashes[least[first[inside]]]


def cover_ranks(words: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Ranks of the covered positions by the bytes that follow, and by how many: nearly ``length`` less the longest shift."""
    covered = np.zeros(PERIOD, bool)
    covered[COVER] = True
    places, new = sorted_by_words(words, np.flatnonzero(np.resize(covered, len(words) - 24)))
    ranks, reach = np.zeros(len(words), np.int64), 32
    ranks[places] = np.cumsum(new)
    while step := min(reach, length - PERIOD + 1 - reach) // PERIOD * PERIOD:
        pairs = (ranks[places] << 32) | ranks[np.minimum(places + step, len(words) - 1)]
        ranks[places] = np.unique(pairs, return_inverse=True)[1]
        reach += step
    return ranks, reach


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes occur again in any of them."""
    data = np.frombuffer(b"".join(texts) + bytes(length + 2 * PERIOD), np.uint8)
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)
    ranks, reach = cover_ranks(words, length)
    counts = np.array([len(t) - length + 1 for t in texts])
    starts = np.repeat(np.cumsum([0, *map(len, texts[:-1])]) - np.cumsum([0, *counts[:-1]]), counts) + np.arange(counts.sum())
    again = np.zeros(len(data), bool)

    def compare(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for suffixes that agree on 32 bytes, by their first ``length`` bytes."""
        shift = _SHIFT[own % PERIOD, other % PERIOD]
        side = np.sign(ranks[own + shift] - ranks[other + shift])
        tied = np.flatnonzero((side == 0) & (own != other))
        for k in range(length - (length - reach + 7) // 8 * 8, length, 8):
            a, b = words[own[tied] + k], words[other[tied] + k]
            side[tied] = (a > b).astype(np.int64) - (a < b)
            tied = tied[a == b]
        return side

    by_byte = starts[np.argsort(data[starts], kind="stable")]
    for bucket in np.split(by_byte, np.flatnonzero(np.diff(data[by_byte])) + 1):
        suffix, new = sorted_by_words(words, bucket)
        group = np.cumsum(new) - 1
        while len(suffix):  # quicksort of all groups at once; those that equal the pivot are done
            sizes = np.bincount(group)
            several = sizes[group] > 1
            group, suffix = np.unique(group[several], return_inverse=True)[1], suffix[several]
            if not len(suffix):
                break
            sizes = np.bincount(group)
            pivots = suffix[np.cumsum(sizes) - sizes + sizes // 2]
            side = compare(suffix, pivots[group])
            equal = side == 0
            again[suffix[equal & (np.bincount(group[equal])[group] > 1)]] = True
            group, suffix = 2 * group[~equal] + (side[~equal] > 0), suffix[~equal]
            order = np.argsort(group, kind="stable")
            group, suffix = group[order], suffix[order]
    return np.split(again[starts], np.cumsum(counts)[:-1])


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans (``start``, ``end``) covered by strings that occur again, which may overlap.

    ``texts`` has ``id``, ``text``, and ``mark`` and ``n_bytes``, which tell a text from
    others. So do the spans, which hold for all documents with that text.
    """
    names = ["marks", "sizes", "starts"]

    def find_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, at = text_bytes(batch.column(1))
            new = np.ones(batch.num_rows, bool)
            for first, _, grams in stretches(data, at, length):
                rows = np.searchsorted(at, first, "right") - 1
                order = np.lexsort((grams, rows))
                rows, grams = rows[order], grams[order]
                own = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(grams, prepend=np.uint64(0)) != 0))
                times = np.diff(own, append=len(rows))
                rows, grams = rows[own], grams[own]
                begins = new[rows] & (np.diff(rows, prepend=-1) > 0)  # once a document
                new[rows] = False
                keys = batch.select(["id", "mark", "n_bytes"]).take(pa.array(rows))
                columns = [pa.array(grams.view(np.int64)), pa.array(times), *keys.columns, pa.array(begins)]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "times", "id", "mark", "n_bytes", "begins"])

    def as_batch(held: dict[tuple[int, bytes], list[tuple]]) -> pa.RecordBatch:
        bounds = pa.array(np.cumsum([0, *map(len, held.values())]), pa.int32())
        places = zip(*(place for own in held.values() for place in own), strict=True)
        lists = [pa.ListArray.from_arrays(bounds, pa.array(p, pa.int64())) for p in places]
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in held], pa.int64()), pa.array([k[1] for k in held], pa.binary()), *lists], ["gram", "text", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in small_batches(batches):
            own, source = batch.column("id"), batch.column("source")
            batch = batch.filter(pc.fill_null(pc.equal(own, source), pc.is_null(source)))
            data, at = text_bytes(batch.column(1))
            marks, sizes, copies = (batch.column(k).to_pylist() for k in ("mark", "n_bytes", "copies"))
            wanted, whole = np.unique(batch.column("grams").flatten().to_numpy()).view(np.uint64), memoryview(data)
            for first, last, grams in stretches(data, at, length):
                keep = np.isin(grams, wanted)
                first, last, grams = first[keep], last[keep], grams[keep]
                owners = np.searchsorted(at, first, "right") - 1
                for a, b, gram, row, begin in zip(first.tolist(), last.tolist(), grams.view(np.int64).tolist(), owners.tolist(), at[owners].tolist(), strict=True):
                    places = held.setdefault((gram, bytes(whole[a : b + length])), [])
                    size += 64 if places else b - a + length + 300
                    places += [(marks[row], sizes[row], a - begin)] * min(copies[row], 2)  # a text with copies counts twice
                if size > HELD_BYTES:
                    yield as_batch(held)
                    held, size = {}, 0
        if held:
            yield as_batch(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((g, t, p) for b in batches for g, t, *p in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), *(b.column(n) for n in names), strict=True))
        block, size = [], 0
        for _, own in groupby(rows, key=lambda row: row[0]):
            same: dict[bytes, list] = {}
            for _, text, places in own:
                same.setdefault(text, []).append([p.values.to_numpy(zero_copy_only=False) for p in places])
            if len(same) > 1 or len(places[0]) > 1 or len(same[text]) > 1:
                block += [(text, [np.concatenate(p) for p in zip(*all_places, strict=True)]) for text, all_places in same.items()]
                size += sum(map(len, same))
            if size > BLOCK_BYTES:
                yield from spans_of(block)
                block, size = [], 0
        if block:
            yield from spans_of(block)

    def spans_of(block: list[tuple]) -> Iterator[pa.RecordBatch]:
        for (text, (marks, sizes, starts)), again in zip(block, repeated_starts([b[0] for b in block], length), strict=True):
            edges = np.diff(again | (len(marks) > 1), prepend=False, append=False).nonzero()[0]
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (marks, sizes, starts + a, starts + b - 1 + length)], ["mark", "n_bytes", "start", "end"])

    shared_dir(texts.sparkSession)
    grams = texts.where(F.col("n_bytes") >= length).select("id", "text", "mark", "n_bytes").mapInArrow(find_grams, "gram bigint, times bigint, id bigint, mark bigint, n_bytes bigint, begins boolean").checkpoint()
    several = grams.groupBy("gram").agg(F.sum("times").alias("times")).where("times > 1").select("gram").checkpoint()
    wanted = grams.join(several, "gram").groupBy("mark", "n_bytes").agg(
        F.min("id").alias("source"), F.greatest(F.count_if("begins"), F.lit(1)).alias("copies"), F.collect_set("gram").alias("grams")
    )
    # The texts are dealt out as for the last join, which uses the same shuffle again; so `cut` picks the sources.
    joined = texts.join(wanted, ["mark", "n_bytes"]).select("id", "text", "mark", "n_bytes", "source", "copies", "grams")
    found = joined.mapInArrow(cut, "gram bigint, text binary, " + ", ".join(f"{name} array<bigint>" for name in names))
    return found.repartition("gram").sortWithinPartitions("gram").mapInArrow(search, "mark bigint, n_bytes bigint, start bigint, end bigint")


def remove_long_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are compared as UTF-8 bytes. Strings are judged before anything is
    removed, never cross documents, and may overlap their own repetition; all
    their occurrences go, the first one too. Returns ``id_column``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs that don't touch) and ``kept``, the
    remaining bytes, which may begin or end within a character.

    A NULL text counts as empty and keeps its row. Rows that repeat an id, and
    rows without one, are documents of their own. An empty table gives no rows;
    other columns are not read. ``length`` is 64 or more.
    """
    if length < 64:
        raise ValueError("length must be 64 or more")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumns({"mark": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("bigint")})
    spans = repeated_spans(docs, length).groupBy("mark", "n_bytes").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = docs.join(spans, ["mark", "n_bytes"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, at = text_bytes(batch.column(1))
            counts, kept = [], []
            for i, spans in enumerate(batch.column(2)):
                text = data[at[i] : at[i + 1]]
                if not spans.is_valid:
                    counts.append((len(text), 0, 0))
                    kept.append(text.tobytes())
                    continue
                starts, ends = (np.sort(spans.values.field(k).to_numpy()) for k in (0, 1))
                # A run ends where as many spans have ended as begun, and none begins at once.
                gap = np.flatnonzero(starts[1:] > ends[:-1])
                starts, ends = starts[np.append(0, gap + 1)], ends[np.append(gap, len(ends) - 1)]
                left = [text[a:b].tobytes() for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)]
                counts.append((len(text), int((ends - starts).sum()), len(starts)))
                kept.append(b"".join(left))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] if counts else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = joined.select("id", "text", "spans").mapInArrow(remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return result.withColumnRenamed("id", id_column)

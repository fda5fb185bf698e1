"""Find and remove passages that documents share, even where a few words differ.

Every text is sampled for seeds, runs of ``SEED_WORDS`` words: all with a small
hash, and of each ``WINDOW`` neighbouring ones the smallest. A passage of 50
words with every fifth changed still has several whole runs. A seed links each
document that holds it to the first and to the nearest earlier one, so a passage
in many documents costs two links per document and seed. The nearest matters
where earlier documents hold parts of a passage, and so take the first place.
Where neither link explains a seed that many documents hold, all its earlier
holders are tried: those whose words around the seed have enough in common with
the document's are compared as well.

Documents are compared that two seeds link, apart but near each other in both. The runs of
words that both hold are matches; the best chain of matches in the same order,
less a cost for gaps, is found with a Fenwick tree and then aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlens.llm.word_arrays import mix, small_batches, split_words
from portlens.session import shared_dir

SEED_WORDS = 4
WINDOW = 16
#: Share of all seeds that are taken whatever their neighbours.
SEED_SHARE = 0.3
#: How far apart two seeds that link documents may begin, and by how much their distance may differ between the two.
SEED_SPAN, SEED_DRIFT = 60, 15
#: Holders of a seed that meet at once.
BLOCK_ROWS = 4096
#: Words between two matches of a chain at most, and what each word of a gap's difference costs.
WIDEST_GAP = 60
SKIP_COST = 0.5


def window_minima(values: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Positions of the last smallest value in every run of ``window`` values of the same text.

    A text with fewer values has one run. Positions come once each, in order.
    """
    if not len(values):
        return np.zeros(0, np.int64)
    best = np.arange(len(values))
    end = np.repeat(bounds[1:], np.diff(bounds)) - 1
    reach = 1
    while reach < window:  # doubles the run that `best` looks at, as far as the text goes
        step = min(reach, window - reach)
        other = best[np.minimum(np.arange(len(values)) + step, end)]
        best = np.where(values[other] <= values[best], other, best)
        reach += step
    counts = np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    total = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(bounds[:-1] - total[:-1], runs) + np.arange(total[-1])
    return np.unique(best[starts])


def find_seeds(docs: DataFrame) -> DataFrame:
    """``id``, ``seed`` (hash) and ``at`` (its first word) of the sampled runs of words, each once a document."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, bounds = split_words(batch.column(1), lower=True).shingles(SEED_WORDS)
            hashes = mix(hashes)
            taken = np.union1d(window_minima(hashes, bounds, WINDOW), np.flatnonzero(hashes < np.uint64(int(SEED_SHARE * 2**64))))
            text, seeds = np.searchsorted(bounds, taken, "right") - 1, hashes[taken]
            order = np.lexsort((taken, seeds, text))
            text, seeds, taken = text[order], seeds[order], taken[order]
            new = np.ones(len(taken), bool)
            new[1:] = (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])
            columns = [batch.column(0).take(pa.array(text[new])), pa.array(seeds[new].view(np.int64)), pa.array((taken - bounds[text])[new].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "seed", "at"])

    return docs.select("id", "text").mapInArrow(sample, "id bigint, seed bigint, at int")


def find_links(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links by the first and the nearest earlier holder of a seed, and the holders of seeds with more of them.

    Links are pairs ``id``, ``source`` of documents, the later one first, that two
    seeds link which don't overlap but are near each other. Holders have ``seed``,
    ``id``, ``at`` and ``place``, how many earlier rows hold the seed.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)  # the first and the last row of the seed read last
        for batch in batches:
            seed, own, at = rows = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            if not len(seed):
                continue
            place = np.arange(len(seed))
            first = np.maximum.accumulate(np.where(np.append(True, seed[1:] != seed[:-1]), place, 0))
            before = np.maximum(place - 1, first)
            fresh = place >= held.shape[1]
            later = np.concatenate([place[fresh], place[fresh & (before != first)]])
            earlier = np.concatenate([first[fresh], before[fresh & (before != first)]])
            apart = own[later] != own[earlier]
            later, earlier = later[apart], earlier[apart]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own[later], own[earlier], at[later], at[earlier])], ["id", "source", "at", "there"])
            held = rows[:, [first[-1], len(seed) - 1]]

    seeds = find_seeds(docs).select("seed", "id", "at").repartition("seed").sortWithinPartitions("seed", "id")
    links = seeds.mapInArrow(link, "id bigint, source bigint, at bigint, there bigint")
    before = Window.partitionBy("id", "source").orderBy("at").rangeBetween(-SEED_SPAN, -SEED_WORDS)
    shift = F.col("there") - F.col("at")
    near = (F.min(shift).over(before) <= shift + SEED_DRIFT) & (F.max(shift).over(before) >= shift - SEED_DRIFT)
    links = links.select("id", "source", near.alias("near")).where("near").select("id", "source").distinct()
    holders = seeds.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("seed"))).where("holders > 3")
    holders = holders.withColumn("place", F.row_number().over(Window.partitionBy("seed").orderBy("id")) - 1)
    # Stored together, so that the seeds are found and dealt out once.
    both = links.selectExpr("id", "source", "NULL AS seed", "NULL AS at", "NULL AS place").union(holders.selectExpr("id", "NULL", "seed", "at", "place")).checkpoint()
    return both.where("source IS NOT NULL").select("id", "source"), both.where("source IS NULL").select("seed", "id", "at", "place")


def number_word_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and column of each run of three words, in the texts' order, and how many texts have each column.

    The second time that a text holds a run counts as another column, so two texts
    have as many columns in common as runs. Runs that no other text holds are left out.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(text[2:] == text[:-2])
    wide = words.astype(np.int64)
    runs = np.sort((text[inside] << 48) | (wide[inside] << 32) | (wide[inside + 1] << 16) | wide[inside + 2])
    place = np.arange(len(runs))
    time = place - np.maximum.accumulate(np.where(np.append(True, runs[1:] != runs[:-1])[: len(runs)], place, 0))
    _, columns, held = np.unique(((runs & (2**48 - 1)) << 8) | time, return_inverse=True, return_counts=True)
    several = held > 1
    kept = several[columns]
    return (runs >> 48)[kept], (np.cumsum(several) - 1)[columns[kept]], held[several]


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges, one after another, and before them the range that each is from."""
    sizes = ends - starts
    own = np.repeat(np.arange(len(sizes)), sizes)
    return own, np.arange(len(own)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def link_other_holders(holders: DataFrame, words: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Pairs ``id``, ``source`` of a document with ``open`` seeds and any earlier holder that may share a passage around one.

    A passage of n words, of which the share ``similarity`` agrees in order, has at
    most (1 - similarity) * n gaps, so both texts have at least (3 * similarity - 2)
    * n - 2 runs of three words in common. Holders with fewer near the seed are
    left out. Of holders with the same words there, the first stands for all.
    """
    least = (3 * similarity - 2) * min(least_words, SEED_SPAN) - 2 - 1e-6
    block = F.floor(F.col("place") / BLOCK_ROWS).cast("int")
    last = holders.where("open").groupBy("seed").agg(F.max(block).alias("last"))
    start = F.greatest(F.col("at") - SEED_SPAN, F.lit(0))
    around = F.slice("words", start + 1, F.col("at") + SEED_WORDS + SEED_SPAN - start)
    rows = holders.join(last, "seed").withColumn("block", block).join(words, "id").select("seed", "id", "open", "block", "last", around.alias("around"))
    # Each block of holders meets itself and every earlier one.
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("other")).where("open OR other >= block")
    rows = rows.select(
        "seed", F.greatest("block", "other").alias("high"), F.least("block", "other").alias("low"), "id", "around",
        (F.col("open") & (F.col("other") <= F.col("block"))).alias("asks"), (F.col("other") >= F.col("block")).alias("gives"),
    )

    def compare(ids: np.ndarray, asks: np.ndarray, gives: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        asks, gives = np.flatnonzero(asks), np.flatnonzero(gives)
        first: dict[bytes, int] = {}
        for row in gives[np.argsort(ids[gives], kind="stable")].tolist():
            first.setdefault(words[at[row] : at[row + 1]].tobytes(), row)
        gives, found = np.array(list(first.values()), np.int64), [np.zeros((2, 0), np.int64)]
        text, columns, held = number_word_runs(words, at)
        # Runs in many texts are counted as a matrix product, the others by going through the texts that hold them.
        common = held * 32 > len(ids)
        matrix = np.zeros((len(ids), int(common.sum())), np.float32)
        matrix[text[common[columns]], (np.cumsum(common) - 1)[columns[common[columns]]]] = 1
        text, columns = text[~common[columns]], columns[~common[columns]]
        begins = np.searchsorted(text, np.arange(len(ids) + 1))
        place = np.full(len(ids), -1)
        place[gives] = np.arange(len(gives))
        given = np.flatnonzero(place[text] >= 0)
        given = given[np.argsort(columns[given], kind="stable")]
        holders, first_holder = place[text[given]], np.searchsorted(columns[given], np.arange(len(held) + 1))
        theirs = matrix[gives].T
        step = max(1, 2**22 // max(len(gives), 1))
        for a in range(0, len(asks), step):
            own = asks[a : a + step]
            row, taken = spread(begins[own], begins[own + 1])
            k, other = spread(first_holder[columns[taken]], first_holder[columns[taken] + 1])
            shared = np.bincount(row[k] * len(gives) + holders[other], minlength=len(own) * len(gives)).reshape(len(own), -1)
            x, y = np.nonzero((shared + matrix[own] @ theirs >= least) & (ids[own][:, None] > ids[gives]))
            found.append(np.stack([ids[own[x]], ids[gives[y]]]))
        return np.concatenate(found, axis=1)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the group read last, which may go on
        for batch in chain(batches, [None]):
            parts = held if batch is None else [*held, batch]
            if not sum(part.num_rows for part in parts):
                continue
            rows = pa.Table.from_batches(parts).combine_chunks()
            seed, high, low, ids, asks, gives = (rows[n].to_numpy() for n in ("seed", "high", "low", "id", "asks", "gives"))
            edges = np.flatnonzero((np.diff(seed) != 0) | (np.diff(high) != 0) | (np.diff(low) != 0)) + 1
            edges = np.concatenate([[0], edges, [len(ids)] if batch is None else []]).astype(np.int64)
            around = rows["around"].chunk(0)
            words, at = around.flatten().to_numpy().view(np.uint16), np.append(0, np.cumsum(around.value_lengths().to_numpy()))
            groups = zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)
            found = [compare(ids[a:b], asks[a:b], gives[a:b], words[at[a] : at[b]], at[a : b + 1] - at[a]) for a, b in groups]
            pairs = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["id", "source"])
            held = rows.slice(int(edges[-1])).to_batches()

    key = ["seed", "high", "low"]
    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(meet, "id bigint, source bigint").distinct()


def find_matches(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of runs of ``SEED_WORDS`` 16-bit words that both hold, of which none overlap on a diagonal.

    A run that ``b`` repeats counts where it comes first.
    """
    if min(len(a), len(b)) < SEED_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    own, other = (sum(w.view(np.uint16)[k : len(w) - SEED_WORDS + 1 + k].astype(np.uint64) << np.uint64(16 * k) for k in range(SEED_WORDS)) for w in (a, b))
    runs, first = np.unique(other, return_index=True)
    at = np.minimum(np.searchsorted(runs, own), len(runs) - 1)
    x = np.flatnonzero(runs[at] == own)
    y = first[at[x]]
    order = np.lexsort((x, y - x))
    x, y = x[order], y[order]
    fresh = np.ones(len(x), bool)
    fresh[1:] = (np.diff(x) != 1) | (np.diff(y) != 1)
    place = np.arange(len(x))
    keep = (place - np.maximum.accumulate(np.where(fresh, place, 0))) % SEED_WORDS == 0
    return x[keep], y[keep]


def best_chain(x: np.ndarray, y: np.ndarray, weight: float = SEED_WORDS) -> list[int]:
    """Indices of the heaviest chain of matches that rise in both ``x`` and ``y``.

    Each match weighs ``weight``; moving on costs ``SKIP_COST`` for each word by
    which the chain advances further than ``weight``, in both texts together
    halved. A Fenwick tree over ``y`` holds the best chain ending at or before
    each position.
    """
    order = np.lexsort((-y, x))
    ranks = np.unique(y, return_inverse=True)[1] + 1
    size = int(ranks.max())
    tree = [(-np.inf, -1)] * (size + 1)
    cost = SKIP_COST / 8  # for a word in either text
    before, best, top = [-1] * len(x), -np.inf, -1
    for i in order.tolist():
        place = int(x[i] + y[i]) * cost
        k, found = int(ranks[i]) - 1, (-np.inf, -1)
        while k:
            found = max(found, tree[k])
            k &= k - 1
        score = weight
        if found[0] - place > 0:
            score, before[i] = weight + found[0] - place, found[1]
        k, entry = int(ranks[i]), (score + place, i)
        while k <= size:
            if tree[k] < entry:
                tree[k] = entry
            k += k & -k
        if score > best:
            best, top = score, i
    chain = []
    while top >= 0:
        chain.append(top)
        top = before[top]
    return chain[::-1]


def extend(a: np.ndarray, b: np.ndarray, credit: float, similarity: float) -> tuple[int, int]:
    """How many words from the start two texts agree on, bridging differing ones, and how many of them match.

    ``credit`` is by how many words what they continue exceeds ``similarity``.
    Most of the added words must match too.
    """
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    hits, length = np.cumsum(same), np.arange(1, n + 1)
    ends = np.flatnonzero(same & (credit + hits - similarity * length > -1e-9) & (5 * hits >= 3 * length))
    return (int(length[ends[-1]]), int(hits[ends[-1]])) if len(ends) else (0, 0)


def matching_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two short word sequences."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum(row[1:], row[:-1] + (b == word))
        row = np.maximum.accumulate(row)
    return int(row[-1])


def align_chain(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, least_words: int, similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Aligned stretches along a chain: start and end in ``a``, in ``b``, and words that match.

    A gap that is too wide, or in which hardly a word agrees, ends a stretch,
    unless one side is too short for a passage and both together are similar.
    """
    found: list[list[int]] = []
    for s, t in zip(x.tolist(), y.tolist(), strict=True):
        e, f = min(s + SEED_WORDS, len(a)), min(t + SEED_WORDS, len(b))
        if found:
            last = found[-1]
            gap = s - last[1], t - last[3]
            if max(gap) <= WIDEST_GAP:
                between = matching_words(a[last[1] : s], b[last[3] : t]) if min(gap) > 0 else 0
                same = last[4] + between + max(0, SEED_WORDS + min(0, *gap))
                if min(gap) <= 4 or 2 * between >= min(gap):
                    last[1], last[3], last[4] = e, f, same
                    continue
                found.append([s, e, t, f, SEED_WORDS, between])
                continue
        found.append([s, e, t, f, SEED_WORDS, -1])
    joined: list[list[int]] = []
    for piece in found:
        if joined and piece[5] >= 0:
            last = joined[-1]
            same, length = last[4] + piece[5] + piece[4], max(piece[1] - last[0], piece[3] - last[2])
            if min(last[1] - last[0], piece[1] - piece[0]) < least_words and same >= similarity * length:
                last[1], last[3], last[4] = piece[1], piece[3], same
                continue
        joined.append(piece)
    for s, e, t, f, same, _ in joined:
        back, hits = extend(a[:s][::-1], b[:t][::-1], same - similarity * max(e - s, f - t), similarity)
        s, t, same = s - back, t - back, same + hits
        on, hits = extend(a[e:], b[f:], same - similarity * max(e - s, f - t), similarity)
        e, f, same = e + on, f + on, same + hits
        yield s, e, t, f, min(same, max(e - s, f - t))


def shared_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document holds too.

    Returns ``id_column``, ``start_word`` and ``end_word`` (word positions from 0,
    the end is not included), ``source_id`` with ``source_start`` and
    ``source_end``, and ``similarity``, the share of words that agree. Earlier
    means a smaller id; only the first document with a passage is free of rows
    for it. Words compare with A-Z in lower case.

    A NULL or empty text, and a row whose id is NULL, shares nothing. Rows that
    repeat an id count as the same document, represented by its greatest text.
    An empty table gives no rows; other columns are not read.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    links, holders = find_links(docs)
    wanted = links.select("id").union(links.select("source")).union(holders.select("id")).distinct()
    words = word_numbers(docs).join(wanted, "id", "left_semi").groupBy("id").agg(F.max("words").alias("words")).checkpoint()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "start_word", "end_word", "source_id", "source_start", "source_end", "same"]
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                source, own, a, b = (batch.column(k)[row] for k in range(4))
                a, b = a.values.to_numpy(), b.values.to_numpy()
                x, y = find_matches(a, b)
                while len(x):
                    best = best_chain(x, y)
                    # Passages in another order than in the source make chains of their own.
                    left = np.ones(len(x), bool)
                    left[best] = False
                    for s, e, t, f, same in align_chain(a, b, x[best], y[best], least_words, similarity):
                        rows.append((own.as_py(), s, e, source.as_py(), t, f, same))
                        left &= (x < s) | (x >= e)
                    x, y = (x[left], y[left]) if len(best) > 1 else (x[:0], y[:0])
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def passages_of(links: DataFrame) -> DataFrame:
        # Joined by id last, so that documents linked to the same source are aligned in many tasks.
        pairs = links.join(words.select(F.col("id").alias("source"), F.col("words").alias("source_words")), "source").join(words, "id")
        found = pairs.select("source", "id", "words", "source_words").mapInArrow(
            align, "id bigint, start_word bigint, end_word bigint, source_id bigint, source_start bigint, source_end bigint, same bigint"
        )
        length = F.greatest(F.col("end_word") - F.col("start_word"), F.col("source_end") - F.col("source_start"))
        return (
            found.withColumn("similarity", F.col("same") / length).drop("same")
            .where((F.col("end_word") - F.col("start_word") >= least_words) & (F.col("similarity") >= similarity))
        )

    found = passages_of(links).checkpoint()
    spans = found.groupBy("id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans"))
    explained = F.exists("spans", lambda s: (s["start_word"] <= F.col("at")) & (s["end_word"] >= F.col("at") + SEED_WORDS))
    holders = holders.join(spans, "id", "left").select("seed", "id", "at", "place", ((F.col("place") > 2) & ~F.coalesce(explained, F.lit(False))).alias("open"))
    others = link_other_holders(holders, words, least_words, similarity).join(links, ["id", "source"], "left_anti")
    return found.union(passages_of(others)).withColumnRenamed("id", id_column)


def word_numbers(docs: DataFrame) -> DataFrame:
    """``id`` and the text's words as 16-bit hashes, a third of the text's size.

    Alignment compares words of linked documents only; there, a differing word
    passes for equal once in 65,536 times.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column(1), lower=True)
            numbers = (words.hashes >> np.uint64(48)).astype(np.uint16).view(np.int16)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(numbers))], ["id", "words"])

    return docs.select("id", "text").mapInArrow(number, "id bigint, words array<smallint>")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and the white space after them."""
    data = pa.array([text])
    words = split_words(data, lower=False)
    keep = np.ones(len(words.data), bool)
    edges = np.append(words.starts, len(words.data))
    for start, end in spans:
        keep[edges[min(start, len(edges) - 1)] : edges[min(end, len(edges) - 1)]] = False
    return words.data[keep].tobytes().decode()


def remove_shared_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Documents without the passages that an earlier one holds; those left without a word go.

    Returns the columns of ``docs``, of which ``doc_id`` and ``text`` are read.
    ``n_chars``, where there is one, is counted anew for changed texts.
    """
    spans = shared_passages(docs, least_words, similarity).groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("_spans"))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), batch.column("_spans").to_pylist()
            new = [cut_words(t, [(s["start_word"], s["end_word"]) for s in own]) if own and t else t for t, own in zip(texts, spans, strict=True)]
            gone = pa.array([bool(own) and not (t or "").strip() for t, own in zip(new, spans, strict=True)])
            out = batch.select(names).set_column(names.index("text"), "text", pa.array(new, batch.column("text").type))
            if "n_chars" in names:
                counts = [len(t or "") if own else n for t, own, n in zip(new, spans, batch.column("n_chars").to_pylist(), strict=True)]
                out = out.set_column(names.index("n_chars"), "n_chars", pa.array(counts, batch.column("n_chars").type))
            yield out.filter(pa.compute.invert(gone))

    return docs.join(spans, "doc_id", "left").select(*names, "_spans").mapInArrow(cut, docs.schema)

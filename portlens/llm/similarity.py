"""Link documents whose sets of word runs are nearly equal, without comparing all pairs.

1. Equal sets count once. Each remaining set is dealt into parts by token hash,
   a few more than the tokens in which two similar sets may differ. Some parts
   are then equal, so similar sets share a part's hash. As they share several,
   each set can do without its most frequent ones, which passages that many
   documents hold bring about. Whatever the other hashes connect forms a
   cluster; no link leaves a cluster.
2. Within a cluster, similar sets sit together in groups, and a token-group
   matrix holds which tokens occur in each group. A set's overlap with a group's
   tokens bounds its overlap with each member. Only groups within the bound, and
   with a member not yet connected, are opened and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlens.llm.components import components
from portlens.llm.word_arrays import mix, small_batches, split_words
from portlens.session import shared_dir

#: Sets in one group of the matrix, and tokens that one task compares at a time.
GROUP_SETS = 32
TASK_TOKENS = 2_000_000
#: Part hashes that a task holds back to pack them.
HELD_PARTS = 2_000_000


def token_sets(texts: pa.Array, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes of ``run`` words in ascending order, and the texts' bounds."""
    hashes, bounds = split_words(texts, lower=True).shingles(run)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))]).astype(np.int64)


class Parts:
    """How sets of each size are dealt into parts, for links at ``percent`` or more.

    Sizes fall into levels, each a quarter wider than the one below. Two linked
    sets meet at the level of the larger: each set takes part in its own level
    and in that of the largest set it can link with.
    """

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.least = -(-percent // (100 - percent))  # smaller sets link with equal ones only
        self.edges = np.unique(np.floor(self.least * 1.25 ** np.arange(100)).astype(np.int64))

    def level(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1

    def count(self, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts at a level, and how many of them two linked sets share at least.

        That is the parts less the most tokens that only one of such sets has. It is
        more than the parts that a set of the level leaves empty, but for rare ones.
        """
        differ = 2 * (self.edges[level + 1] - 1) * (100 - self.percent) // (100 + self.percent)
        shared = 4 + 3 * differ // 10
        return differ + shared, shared

    def hashes(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part hashes of all sets in a row, the set of each, and how many its set can spare.

        What a set can spare counts for each of its two levels alone; it is
        doubled, and odd for the upper level. Two linked sets have at least one
        more filled part in common than either can spare.
        """
        sizes = np.diff(bounds)
        own, top = self.level(sizes), self.level(sizes * 100 // self.percent)
        out, owners, spare = [], [], []
        for upper, level, chosen in ((0, own, sizes >= self.least), (1, top, (sizes >= self.least) & (top > own))):
            sets = np.flatnonzero(chosen)
            if not len(sets):
                continue
            parts, shared = self.count(level[sets])
            at = np.concatenate([[0], np.cumsum(parts)])
            n = sizes[sets]
            total = np.concatenate([[0], np.cumsum(n)])
            token = mix(tokens[np.repeat(bounds[:-1][sets] - total[:-1], n) + np.arange(total[-1])])
            place = np.repeat(at[:-1], n) + (token % np.repeat(parts, n).astype(np.uint64)).astype(np.int64)
            sums = np.zeros(at[-1], np.uint64)
            np.add.at(sums, place, mix(token))
            filled = np.bincount(place, minlength=at[-1]) > 0
            owner = np.repeat(sets, parts)
            number = np.arange(at[-1]) - np.repeat(at[:-1], parts)
            label = (np.repeat(level[sets], parts).astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64)
            named = mix(sums + mix(label))
            out.append(named[filled])
            owners.append(owner[filled])
            # Sets with so many empty parts may share those alone: all such sets of a level meet.
            empty = np.bincount(np.repeat(np.arange(len(sets)), parts), ~filled, len(sets))
            out.append(mix(level[sets[empty >= shared]].astype(np.uint64)))
            owners.append(sets[empty >= shared])
            extra = 2 * np.maximum(shared - empty.astype(np.int64) - 1, 0) + upper
            spare += [np.repeat(extra, parts)[filled], extra[empty >= shared]]
        if not out:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(out)[order], owners[order], np.concatenate(spare)[order]


class TokenGroups:
    """The token-group matrix of some sets, a sorted row of tokens for each group."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.members, self.tokens, self.at, self.owners = [], [], [], []
        # Neighbours in this order share their smallest token, as similar sets mostly do.
        order = sorted(range(len(sets)), key=lambda i: (sets[i][:2].tolist(), i))
        for k in range(0, len(order), GROUP_SETS):
            members = np.array(order[k : k + GROUP_SETS])
            tokens = np.concatenate([sets[i] for i in members])
            owners = np.repeat(np.arange(len(members)), self.sizes[members])
            by_token = np.argsort(tokens, kind="stable")
            union, first = np.unique(tokens[by_token], return_index=True)
            self.members.append(members)
            self.tokens.append(union)
            self.at.append(np.append(first, len(tokens)))
            self.owners.append(owners[by_token])

    def linked(self, query: np.ndarray, group: int, percent: int) -> np.ndarray:
        """Members of a group that link with a set; the group stays closed if its tokens rule that out."""
        union = self.tokens[group]
        place = np.minimum(np.searchsorted(union, query), len(union) - 1)
        hit = place[union[place] == query]
        if 100 * len(hit) < percent * len(query):
            return self.members[group][:0]
        starts, counts = self.at[group][hit], self.at[group][hit + 1] - self.at[group][hit]
        total = np.concatenate([[0], np.cumsum(counts)])
        owners = self.owners[group][np.repeat(starts - total[:-1], counts) + np.arange(total[-1])]
        members = self.members[group]
        both = np.bincount(owners, minlength=len(members))
        return members[100 * both >= percent * (len(query) + self.sizes[members] - both)]


def connect(sets: list[np.ndarray], queries: list[int], against: list[int], percent: int) -> np.ndarray:
    """A label for each set; equal labels connect all links between ``queries`` and ``against``."""
    labels = np.arange(len(sets))
    groups = TokenGroups([sets[i] for i in against])
    ids = [np.array(against)[m] for m in groups.members]
    for q in queries:
        for g, members in enumerate(ids):
            if (labels[members] == labels[q]).all():
                continue
            for other in np.unique(labels[np.array(against)[groups.linked(sets[q], g, percent)]]):
                labels[labels == other] = labels[q]
    return labels


def similar_documents(docs: DataFrame, percent: int = 80, run: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The number of distinct word runs of each document, and the component it is linked into.

    Documents link when the runs of ``run`` words that both have are at least
    ``percent`` percent (51 to 99) of those that either has. ``component_id`` is
    the smallest id that links lead to. Words compare with A-Z in lower case; a
    text of fewer words is one run. No link between any two documents is missed.

    A NULL, empty or blank text has no run and links with nothing, not even with
    its like. Repeated rows each get a result; of rows that repeat an id with
    another text, one stands for all. Rows with a NULL id get NULL as component. An empty table gives no
    rows; other columns are not read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    parts = Parts(percent)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def keys_of(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Two hashes of each set."""
        sums = np.zeros((2, len(bounds) - 1), np.uint64)
        for k in range(2):
            np.add.at(sums[k], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), mix(tokens + np.uint64(k)))
        return sums

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens, bounds = token_sets(batch.column(1), run)
            sums = keys_of(tokens, bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds)), *[pa.array(s.view(np.int64)) for s in sums]], ["id", "size", "key1", "key2"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[tuple, int] = {}
        held: list[tuple] = []
        for batch in small_batches(batches):
            tokens, bounds = token_sets(batch.column(1), run)
            # Of equal sets that one task meets, those after a smaller id can go: the smallest of all stands for them.
            new = np.ones(batch.num_rows, bool)
            for i, (own, *key) in enumerate(zip(batch.column(0).to_pylist(), *keys_of(tokens, bounds).tolist(), strict=True)):
                new[i] = own < least.get(tuple(key), own + 1)
                if new[i]:
                    least[tuple(key)] = own
            sizes = np.diff(bounds)
            batch, tokens, bounds = batch.filter(pa.array(new)), tokens[np.repeat(new, sizes)], np.concatenate([[0], np.cumsum(sizes[new])])
            hashes, owners, spare = parts.hashes(tokens, bounds)
            held.append((hashes, batch.column(0).to_numpy()[owners], spare.astype(np.int32)))
            if sum(len(h[0]) for h in held) > HELD_PARTS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def packed(held: list[tuple]) -> pa.RecordBatch:
        """A row per bucket with its parts: as arrays they take half the room of rows in the shuffle."""
        hashes, ids, spare = (np.concatenate(h) for h in zip(*held, strict=True))
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        kinds, starts = np.unique(bucket[order], return_index=True)
        bounds = pa.array(np.append(starts, len(order)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(a[order])) for a in (hashes.view(np.int64), ids, spare)]
        return pa.RecordBatch.from_arrays([pa.array(kinds), *lists], ["bucket", "parts", "ids", "spares"])

    signed = docs.mapInArrow(sign, "id bigint, size bigint, key1 bigint, key2 bigint").checkpoint()
    key = ["size", "key1", "key2"]
    # Equal sets: the document with the smallest id stands for all.
    first = signed.where("size > 0 AND id IS NOT NULL").groupBy(*key).agg(F.min("id").alias("id")).checkpoint()
    # The largest shuffle. A part never leaves its bucket, so those that several sets hold are found without another.
    dealt = docs.where("id IS NOT NULL").mapInArrow(deal, "bucket int, parts array<bigint>, ids array<bigint>, spares array<int>").repartition("bucket")
    rows = dealt.select("bucket", F.inline(F.arrays_zip("parts", "ids", "spares"))).toDF("bucket", "part", "id", "spare")
    holders = Window.partitionBy("bucket", "part")
    shared = rows.withColumns({"n": F.count("*").over(holders), "v": F.min("id").over(holders), "last": F.max("id").over(holders)}).where("v < last")
    frequent_first = Window.partitionBy("id", F.col("spare") % 2).orderBy(F.desc("n"), "part")
    rare = shared.withColumn("place", F.row_number().over(frequent_first)).where("place > spare DIV 2").select("id", "part").repartition("part")
    hubs = rare.groupBy("part").agg(F.min("id").alias("v"), F.max("id").alias("last")).where("v < last")
    clusters = components(rare.join(hubs, "part").select(F.col("id").alias("u"), "v"))
    labels = components(link_clusters(docs, clusters.join(first.select("id", "size"), "id"), percent, run))
    named = first.join(labels, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    return (
        signed.join(named, key, "left")
        .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    )


def link_clusters(docs: DataFrame, clusters: DataFrame, percent: int, run: int) -> DataFrame:
    """Edges (``u``, ``v``) that connect all linked documents of each cluster.

    A cluster of more than ``TASK_TOKENS`` tokens is dealt into shares, and each
    two shares meet in a task of their own, so that no task grows with it.
    """
    # Copies of a single set have nothing left to compare.
    totals = clusters.groupBy("component").agg(F.ceil(F.sum("size") / TASK_TOKENS).cast("int").alias("shares"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    dealt = clusters.join(totals, "component").withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int"))
    tasks = dealt.select(
        "id", "component", "share",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("shares") - 1), lambda k: F.struct(F.least(k, "share").alias("low"), F.greatest(k, "share").alias("high")))).alias("task"),
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        table = table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])
        ids, share = table["id"].to_numpy(), table["share"].to_numpy()
        tokens, bounds = token_sets(table["text"].combine_chunks(), run)
        sets = [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        low, high = (np.flatnonzero(share == s).tolist() for s in (share.min(), share.max()))
        # Tokens of one set alone take part in no overlap: sets with too many of them link with none.
        kinds, counts = np.unique(tokens, return_counts=True)
        known = np.add.reduceat(counts[np.searchsorted(kinds, tokens)] > 1, bounds[:-1], dtype=np.int64)
        able = 100 * known >= percent * np.diff(bounds)
        labels = connect(sets, [i for i in low if able[i]], [i for i in high if able[i]] or high[:1], percent)
        first = np.full(len(ids), len(ids))
        np.minimum.at(first, labels, np.arange(len(ids)))
        return pa.table({"u": ids, "v": ids[first[labels]]})

    return docs.join(tasks, "id").groupBy("component", "task").applyInArrow(compare, "u bigint, v bigint").where("u <> v")

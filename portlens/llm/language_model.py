"""Score texts with a word bigram model counted over the training part of a corpus.

The model is a backoff automaton. A state is the last word read; an arc is a
pair of words seen at least ``LEAST_PAIR`` times, weighted by its discounted
share of the first word's occurrences; what the discounts and rarer pairs leave
over is the weight of the state's failure arc, which leads to the state without
history, where every word has its smoothed share of all words. Reading a text
once from left to right adds up the logarithms.

The automaton of a large corpus fits nowhere, but a block of documents can only
visit states and arcs for its own words. Each block sends its distinct words and
pairs with their training counts to shards; shards add up the counts and answer
each block in the order in which it asked. All of it travels as arrays, not as
a row per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.llm.word_arrays import mix, split_words
from portlens.session import new_work_dir

#: Text bytes in a block, on average; a shard gets about as many hashes as two blocks have words.
BLOCK_BYTES = 8 << 20
LEAST_PAIR = 2
DISCOUNT = 0.75
END = mix(np.array([0x656E64], np.uint64))[0]  # the end of a text, counted as a word
_HALF = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and the texts' bounds."""
    words = split_words(texts, lower=True)
    texts_end = words.bounds[1:]
    return np.insert(words.hashes, texts_end, END), words.bounds + np.arange(len(words.bounds))


def pair_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token, its pair with the one before: half of it names the first word. 0 at a text's start."""
    out = np.zeros(len(tokens), np.uint64)
    first, second = tokens[:-1], tokens[1:]
    out[1:] = (first & ~_LOW) | (mix(first ^ mix(second)) & _LOW)
    out[bounds[:-1]] = 0
    return out


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], *[np.add.reduceat(v[order], starts, dtype=v.dtype) for v in values]


def _deal(keys: np.ndarray, kind: int, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its keys; the same keys are always dealt alike."""
    shard = (keys >> _HALF if kind == WORD else mix(keys)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    at = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(at)).tolist():
        yield s, order[at[s] : at[s + 1]]


#: Rows of distinct words and pairs with counts, of what arcs cover for each first word, and of a shard's sums.
WORD, PAIR, COVERED, SUMS = range(4)
_SCHEMA = "kind int, shard int, block int, keys binary, values binary"
_ARROW = pa.schema([("kind", pa.int32()), ("shard", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])


def pack(numbers: np.ndarray) -> bytes:
    """First bytes of all numbers, then their second bytes, and so on: small or ordered numbers then compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes() if len(numbers) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind)[:, 0] if data else np.zeros(0, kind)


def _table(rows: list[tuple]) -> pa.Table:
    if not rows:
        return _ARROW.empty_table()
    plain = lambda x: pack(x) if isinstance(x, np.ndarray) else x
    return pa.table([pa.array(map(plain, column), f.type) for column, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW)


def _arrays(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [unpack(b, kind) for b in table[column].to_pylist()]


def _joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


class BackoffAutomaton:
    """States, arcs and failure arcs that some texts can visit."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, kept: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: int, distinct: int) -> None:
        """``kept`` is the share of each word's occurrences that its arcs cover; keys are in order."""
        self.words, self.counts, self.pairs = words, counts, pairs
        self.total, self.distinct = total, distinct
        self.failure = 1.0 - kept
        self.pair_counts = pair_counts

    def read(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known words, base score and model score of each text."""
        at = np.searchsorted(self.words, tokens)
        count = self.counts[at]
        alone = (count + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        pairs = pair_hashes(tokens, bounds)
        arc = np.minimum(np.searchsorted(self.pairs, pairs), max(len(self.pairs) - 1, 0))
        taken = self.pairs[arc] == pairs if len(self.pairs) else np.zeros(len(pairs), bool)
        state = np.append(at[:1], at[:-1])  # the word before; none at a text's start
        failure = self.failure[state]
        failure[bounds[:-1]] = 1.0
        weight = np.zeros(len(tokens))
        weight[taken] = (self.pair_counts[arc[taken]] - DISCOUNT) / self.counts[state[taken]]
        add = lambda x: np.add.reduceat(x, bounds[:-1])
        return add((count > 0).astype(np.int64)), add(np.log10(alone)), add(np.log10(weight + failure * alone))


def score_documents(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model counted over the rows for which ``training`` is true.

    Returns ``id_column``, ``held_out`` (not in training), ``n_tokens`` (words
    and one end), ``n_known`` (of them seen in training), ``train_tokens``,
    ``base_score`` (single words) and ``score`` (the model), both as log10 of the
    text's probability. Words compare with A-Z in lower case.

    A NULL or empty text is just its end. A NULL ``training`` holds the row out.
    Repeated rows count and are scored each time. An empty table gives no rows;
    columns that neither name nor ``training`` needs are not read.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "language-model")
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = shards = 1 + size // BLOCK_BYTES
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.schema(_SCHEMA).parquet(f"{work}/{name}")

    def count(table: pa.Table) -> pa.Table:
        tokens, bounds = token_hashes(table["text"].combine_chunks())
        trained = np.repeat(table["training"].to_numpy(), np.diff(bounds)).astype(np.int64)
        pairs, block = pair_hashes(tokens, bounds), table["block"][0].as_py()
        found = (WORD, *sum_by_key(tokens, trained)), (PAIR, *sum_by_key(pairs[pairs > 0], trained[pairs > 0]))
        return _table([(kind, s, block, keys[at], counts[at]) for kind, keys, counts in found for s, at in _deal(keys, kind, shards)])

    def add(table: pa.Table) -> pa.Table:
        """Answer each block's pairs in the order in which it sent them; words come later."""
        out = []
        for kind in (WORD, PAIR):
            rows = table.filter(pa.compute.equal(table["kind"], kind))
            sent, shard = _arrays(rows, "keys", np.uint64), table["shard"][0].as_py()
            keys, total = sum_by_key(_joined(sent, np.uint64), _joined(_arrays(rows, "values", np.int64), np.int64))
            if kind == PAIR:
                total[total < LEAST_PAIR] = 0
                arcs = total > 0
                # What the arcs of each first word cover, for that word's shard.
                first, covered = sum_by_key(keys[arcs] >> _HALF, total[arcs] - DISCOUNT)
                out += [(COVERED, s, -1, first[at], covered[at]) for s, at in _deal(first << _HALF, WORD, shards)]
            for own, block in zip(sent, rows["block"].to_pylist(), strict=True):
                out.append((kind, shard, block, own if kind == WORD else b"", total[np.searchsorted(keys, own)]))
        return _table(out)

    # Pairs are the bulk: they travel to their shard once, and only their counts come back.
    added = keep(docs.groupBy("block").applyInArrow(count, _SCHEMA).groupBy("shard").applyInArrow(add, _SCHEMA), "counts")

    def weigh(table: pa.Table) -> pa.Table:
        """Answer each block's words with their count and the share of it that arcs cover."""
        rows, arcs = (table.filter(pa.compute.equal(table["kind"], kind)) for kind in (WORD, COVERED))
        sent = _arrays(rows, "keys", np.uint64)
        words, place = np.unique(_joined(sent, np.uint64), return_index=True)
        total = _joined(_arrays(rows, "values", np.int64), np.int64)[place]
        first, covered = sum_by_key(_joined(_arrays(arcs, "keys", np.uint64), np.uint64), _joined(_arrays(arcs, "values", np.float64), np.float64))
        # Words whose hashes agree in the first half share a state's weight.
        half, together = sum_by_key(words >> _HALF, total)
        share = np.zeros(len(half))
        share[np.searchsorted(half, first)] = covered
        share = np.minimum(share / np.maximum(together, 1), 1.0)[np.searchsorted(half, words >> _HALF)]
        answer, shard = np.stack([total.astype(np.float64), share]), table["shard"][0].as_py()
        out = [(WORD, shard, block, b"", answer[:, np.searchsorted(words, own)].ravel()) for own, block in zip(sent, rows["block"].to_pylist(), strict=True)]
        return _table([*out, (SUMS, shard, -1, f"{total.sum()} {(total > 0).sum()}".encode(), b"")])

    words = keep(added.where(F.col("kind") != PAIR).groupBy("shard").applyInArrow(weigh, _SCHEMA), "words")
    # One row per shard has its training tokens and distinct training words.
    number = lambda k: F.sum(F.split(F.col("keys").cast("string"), " ")[k].cast("long"))
    sums = words.where(F.col("kind") == SUMS).agg(number(0), number(1)).first()
    total, distinct = (x or 0 for x in sums)
    answers = words.where(F.col("kind") == WORD).union(added.where(F.col("kind") == PAIR)).drop("keys")

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, bounds = token_hashes(texts["text"].combine_chunks())
        pairs = pair_hashes(tokens, bounds)
        asked = {WORD: np.unique(tokens), PAIR: np.unique(pairs[pairs > 0])}
        found = {WORD: np.zeros((2, len(asked[WORD]))), PAIR: np.zeros((1, len(asked[PAIR])), np.int64)}
        sent = {(kind, s): at for kind, keys in asked.items() for s, at in _deal(keys, kind, shards)}
        for kind, shard, values in zip(*(answers[c].to_pylist() for c in ("kind", "shard", "values")), strict=True):
            found[kind][:, sent[kind, shard]] = unpack(values, found[kind].dtype).reshape(len(found[kind]), -1)
        arcs = found[PAIR][0] > 0
        model = BackoffAutomaton(asked[WORD], *found[WORD], asked[PAIR][arcs], found[PAIR][0][arcs], total, distinct)
        known, base, full = model.read(tokens, bounds)
        held_out = pa.compute.invert(texts["training"])
        return pa.table([texts["id"], held_out, np.diff(bounds), known, np.full(len(known), total), base, full], names)

    names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema["id"].dataType.simpleString()
    return (
        docs.groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(score, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
        .withColumnRenamed("id", id_column)
    )

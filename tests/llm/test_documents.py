"""Corpus operators against brute force, on small texts that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from portlens.llm import bpe, fingerprints, language_model, packing, passages, quality, secret_scan, sharding, similarity, surrogates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, part string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def texts():
    """Random sentences, near and exact copies, a shared passage, and odd texts."""
    draw = random.Random(5)
    vocabulary = ["the", "of", "and", "to", *("".join(draw.choices("aeioubcdlmnprstvé", k=draw.randint(2, 9))) for _ in range(900))]
    some = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    base, passage = some(200), " ".join(some(60))
    out = [" ".join(some(draw.randint(1, 250))) for _ in range(40)]
    for changes in range(0, 24, 2):
        copy = list(base)
        for _ in range(changes):
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
        out.append(" ".join(copy))
    out += [f"{' '.join(some(30))}\n{passage} {' '.join(some(20))}" for _ in range(4)]
    return [*out, out[0], None, "", "  \n\t ", "One", "a b c", "ba " * 3000, "x" * 50_000, "<|endoftext|> it's\n\n 12½ 日本語 \U0001f600"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, None if i % 7 == 0 else "en", None, None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def by_id(texts):
    return {3 * i: t for i, t in enumerate(texts)}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        packing.pack_documents(none, VOCABULARY), language_model.score_documents(none, F.lit(True)), fingerprints.compare_neighbours(none),
        similarity.similar_documents(none), sharding.shard_documents(none, 3), surrogates.replace_private_data(none, b"k"),
        quality.judge_quality(none), passages.shared_passages(none), passages.remove_shared_passages(none),
        secret_scan.find_candidates(none),
    ):
        assert result.count() == 0


def test_codec_equals_the_tokenizers_library(by_id):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    codec = bpe.codec(bpe.read_vocabulary(VOCABULARY))
    draw = random.Random(2)
    texts = [t or "" for t in by_id.values()] + ["".join(draw.choices("ab's'tlvrem d\n\t é1½'!　", k=draw.randint(0, 40))) for _ in range(3000)]
    ids, bounds = codec.encode(pa.array(texts))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [e.ids for e in expected]
    assert codec.decode(ids, bounds) == texts


def test_packing_holds_every_token_once_in_few_sequences(docs, by_id):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack_documents(docs, VOCABULARY, size=128, keep_tokens=True).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(pieces[r.doc_id]) and r.length == len(r.tokens) and r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4"))
        assert r.piece == 0 or r.length == 128
        pieces[r.doc_id] += r.tokens
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in by_id.items()}
    for own in places.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(places) <= 1.1 * sum(r.length for r in rows) / 128 + 8


def test_best_fit_closes_the_fullest_first():
    bins = packing.BestFit(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third opens, so the one with 8 closes
    assert [bins.place(n) for n in (2, 4)] == [(1, 7), (0, 6)]


@pytest.mark.parametrize(("percent", "run"), [(90, 3), (80, 5), (60, 2)])
def test_similar_documents_lose_no_link(docs, by_id, percent, run, monkeypatch):
    monkeypatch.setattr(similarity, "TASK_TOKENS", 700)  # deals the larger clusters into shares
    sets = {}
    for i, t in by_id.items():
        w = words_of(t)
        sets[i] = {tuple(w[k : k + run]) for k in range(max(1, len(w) - run + 1))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs, percent, run).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_passages_cover_what_documents_share(docs, by_id):
    rows = passages.shared_passages(docs).collect()
    covered = defaultdict(set)
    for r in rows:
        assert r.source_id < r.doc_id and r.similarity >= 0.8
        covered[r.doc_id] |= set(range(r.start_word, r.end_word))
    seen, shared = {}, defaultdict(set)
    for i in sorted(by_id):
        w = words_of(by_id[i])
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k : k + 50]), i) != i:
                shared[i] |= set(range(k, k + 50))
    assert shared and all(shared[i] <= covered[i] for i in shared)
    left = {r.doc_id: r.text for r in passages.remove_shared_passages(docs).collect()}
    assert all(left[i] == t for i, t in by_id.items() if i not in covered)
    assert all(len(words_of(left.get(i))) == len(words_of(by_id[i])) - len(c) for i, c in covered.items())


@pytest.mark.parametrize(("changes", "parts", "least"), [
    (0, [(0, 45)], 1.0), (0, [(0, 30), (30, 60)], 0.97), (6, [], 0.97), (9, [], 0.97), (12, [], 0.95),
    (12, [(0, 45)], 0.95), (9, [(0, 30), (30, 60)], 0.95),
])
def test_passages_changed_or_held_in_part_by_earlier_documents(spark, changes, parts, least):
    """Of 100 passages of 60 words, each in two documents, the later one is found; ``parts`` stand in documents before both."""
    draw = random.Random(11)
    some = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    rows, later = [], []
    for _ in range(100):
        passage = some(60)
        copy = list(passage)
        for k in draw.sample(range(1, 59), changes):
            copy[k] = some(1)[0]
        for own in [*(passage[a:b] for a, b in parts), passage, copy]:
            rows.append((len(rows), " ".join(some(40) + own + some(40))))
        later.append(len(rows) - 1)
    found = {r.doc_id: r for r in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) <= set(later) and len(found) >= least * len(later)
    assert all(r.source_id == r.doc_id - 1 and 40 <= r.start_word and r.end_word <= 100 for r in found.values())


def test_passages_whose_every_part_stands_in_nearer_documents(spark):
    """Parts of under 50 words stand in documents before and between the two that share the whole passage."""
    draw = random.Random(13)
    some = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    rows, pairs = [], set()
    for _ in range(20):
        passage = some(60)
        parts = [passage[a:b] for a, b in ((0, 18), (12, 33), (27, 48), (42, 60))]
        for own in [*parts, passage, *parts, passage]:
            rows.append((len(rows), " ".join(some(70) + own + some(70))))
        pairs.add((len(rows) - 1, len(rows) - 6))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == pairs
    assert all(r.start_word <= 70 and r.end_word >= 130 for r in found)


def test_holders_of_a_seed_are_compared_only_where_enough_runs_agree(spark):
    """A word that one text repeats 40 times and another 5 times is not 35 runs in common."""
    filler = iter(range(1000, 9000))
    some = lambda n: [next(filler) for _ in range(n)]
    passage = some(26)
    texts = [some(30) + [7] * 5 + some(30), some(10) + [7] * 40 + passage, passage[::-1] + [7] * 40 + passage]
    words = spark.createDataFrame(list(enumerate(texts)), "id long, words array<smallint>")
    holders = spark.createDataFrame([(1, i, t.index(7), i, i > 0) for i, t in enumerate(texts)], "seed long, id long, at int, place int, open boolean")
    pairs = passages.link_other_holders(holders, words, 50, 0.8).collect()
    assert {(r.id, r.source) for r in pairs} == {(2, 1)}


def test_documents_linked_to_one_source_are_aligned_in_many_tasks(spark):
    draw = random.Random(12)
    some = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passage = some(60)
    docs = spark.createDataFrame([(i, " ".join(some(20) + passage + some(20))) for i in range(60)], "doc_id long, text string")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = passages.shared_passages(docs).where("source_id = 0").select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert {r.doc_id for r in rows} == set(range(1, 60))
    assert max(Counter(r.task for r in rows).values()) < 30


def test_scores_equal_a_plain_model(docs, by_id):
    got = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*words_of(t), None] for i, t in by_id.items()}
    train = [t for i, t in tokens.items() if i % 5 != 1]
    single = Counter(w for t in train for w in t)
    pairs = {p: n for p, n in Counter(p for t in train for p in zip(t, t[1:])).items() if n >= language_model.LEAST_PAIR}
    arcs = defaultdict(float)
    for (first, _), n in pairs.items():
        arcs[first] += n - language_model.DISCOUNT
    total = sum(single.values())
    for i, own in tokens.items():
        base = [(single[w] + 0.5) / (total + 0.5 * (len(single) + 1)) for w in own]
        full = base[:1] + [
            max(pairs.get((a, b), 0) - language_model.DISCOUNT, 0) / max(single[a], 1) + (1 - arcs[a] / max(single[a], 1)) * p
            for a, b, p in zip(own, own[1:], base[1:])
        ]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens, got[i].held_out) == (len(own), sum(single[w] > 0 for w in own), total, i % 5 == 1)
        assert got[i].base_score == pytest.approx(np.log10(base).sum()) and got[i].score == pytest.approx(np.log10(full).sum())


def test_fingerprints(docs, by_id):
    got = {r.doc_id: r for r in fingerprints.compare_neighbours(docs).collect()}
    order = sorted(by_id, reverse=True)
    for i, j in zip(order, order[1:] + order[:1]):
        text, after = by_id[i] or "", by_id[j] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert edited != text or got[i].fingerprint == got[i].edited_fingerprint and got[i].near_edited == 1
    same = defaultdict(set)
    for i, t in by_id.items():
        same[t or ""].add(got[i].fingerprint)
    assert all(len(prints) == 1 for prints in same.values())
    # The first 40 texts are unrelated to their neighbours; later ones are near copies of each other.
    long = [r for i, r in got.items() if i < 3 * 39 and len(words_of(by_id[i])) > 60]
    assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)


def test_shards_are_as_even_as_whole_texts_allow(docs, by_id):
    rows = sharding.shard_documents(docs, 4).collect()
    slots, where = defaultdict(list), defaultdict(set)
    for r in rows:
        data = (by_id[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        where[data].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in where.values())


def test_minimax_cuts_are_the_best_ones():
    from itertools import combinations

    draw = random.Random(1)
    for _ in range(200):
        sizes = [draw.randint(0, 9) for _ in range(draw.randint(1, 8))]
        worst = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(worst(c) for n in range(3) for c in combinations(range(1, len(sizes)), n))
        assert worst(sharding.minimax_cuts(sizes, 3)) == best
    assert sharding.minimax_cuts([], 3) == []


def test_quality_figures(docs, by_id):
    for r in quality.judge_quality(docs).collect():
        text, q = by_id[r.doc_id] or "", r.quality
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert q.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w)) and not (q.base_failed and q.kept)


def test_quality_verdict_agrees_with_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id")
    rows = judged.where("NOT quality.base_failed").select("good", "quality.kept").collect()
    assert np.mean([r.kept for r in rows if r.good]) > 0.99 and np.mean([r.kept for r in rows if not r.good]) < 0.4


def test_surrogates(spark):
    # Made-up personal data.
    text = "Mrs. Anna Schmidt, anna.s@mail.example.org, +1 (212) 555-0100, 10.1.2.3, 4111 1111 1111 1111; token = \"0a1b2c3d4e5f60718293\". Mr. Schmidt"
    docs = spark.createDataFrame([(1, text, "x"), (2, "Call +1 (212) 555-0100. Nothing else from 2016-01-02.", "x"), (3, None, "x"), (4, "", "x")], "doc_id long, text string, replaced string")
    rows = {r.doc_id: r for r in surrogates.replace_private_data(docs, b"key").collect()}
    kinds = [r.kind for r in rows[1].replaced]
    assert sorted(kinds) == ["card", "credential", "email", "ip_address", "name", "name", "phone"]
    assert not re.search("Schmidt|anna|555-0100|10\\.1\\.2\\.3|4111 1111|0a1b2c", rows[1].text)
    phone = next(r.surrogate for r in rows[1].replaced if r.kind == "phone")
    assert rows[2].text == f"Call {phone}. Nothing else from 2016-01-02." and rows[3].text is None and rows[4].text == ""
    card = re.sub(r"\D", "", next(r.surrogate for r in rows[1].replaced if r.kind == "card"))
    assert surrogates.luhn(card[:-1]) == int(card[-1])
    for r in rows[1].replaced:
        assert rows[1].text[r.start : r.start + len(r.surrogate)] == r.surrogate


@pytest.mark.parametrize("phone", ["+33 6 12 34 56 78", "(06) 12 34 56 78"])
def test_phone_numbers_written_in_pairs(phone):
    # Made-up phone numbers.
    text, replaced = surrogates.replace_in_text(f"Call {phone} now.", b"key")
    assert [r["kind"] for r in replaced] == ["phone"] and phone[-11:] not in text


def test_names_get_the_same_surrogate_without_their_title():
    # Made-up names.
    text, replaced = surrogates.replace_in_text("Schmidt rang. Mrs. Anna Schmidt called. Schmidt said: Anna, SCHMIDT and Schmidts car. Schmidtke and the anna stay.", b"key")
    first, last = next(r["surrogate"] for r in replaced if " " in r["surrogate"]).split()
    assert text == f"{last} rang. Mrs. {first} {last} called. {last} said: {first}, {last.upper()} and {last}s car. Schmidtke and the anna stay."
    assert "Schmidt" != last and len({r["value_digest"] for r in replaced}) == 3
    text, _ = surrogates.replace_in_text("Do not Miss The Show. The end.", b"key")
    assert text.endswith(". The end.")


def test_surrogates_are_a_permutation_without_fixed_points():
    for sizes in ([10], [10, 10], [5, 21, 10]):
        lists = [[int(k) for k in np.unravel_index(i, sizes)] for i in range(int(np.prod(sizes)))]
        new = [surrogates.permute(x, sizes, b"key") for x in lists]
        assert len({tuple(x) for x in new}) == len(lists) and all(a != b for a, b in zip(lists, new))


def test_secret_filter_on_held_out_findings(spark):
    # Made-up secrets and look-alikes.
    draw = random.Random(3)
    rows = []
    for _ in range(400):
        rows.append(("".join(draw.choices("0123456789abcdef", k=draw.randint(24, 40))), draw.choice(["token =", "of the"]), "a", 1.0))
        rows.append(("".join(draw.choices(["tion", "ing", "ent", "heit", "er"], k=8)), draw.choice(["token =", "of the"]), "a", 0.0))
    model = secret_scan.train_filter(spark.createDataFrame(rows[:500], "candidate string, before string, path string, label double"))
    texts = [(i, f"{before} {candidate} end", None) for i, (candidate, before, _, _) in enumerate(rows[500:])]
    found = secret_scan.scan_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string"), model).collect()
    assert len(found) == len(texts)
    assert np.mean([r.is_secret == (rows[500 + r.doc_id][3] == 1.0) for r in found]) > 0.97

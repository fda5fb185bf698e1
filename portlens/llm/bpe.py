"""Byte-level BPE encoding that works each distinct word out once, along shared prefixes.

Texts are cut into words the way byte-level BPE vocabularies expect, with numpy
over whole batches. The distinct new words of a batch are visited in sorted
order, which is a depth-first walk of their trie: going to the next word keeps
the states of the common prefix. The state of a prefix is the last token of its
encoding. It follows from the states before it: the last token is the one
suffix that is a token and may stand beside the last token of what precedes it.
Walking those states back gives a word's tokens.

Ids equal those of the tokenizers library for the same file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs

from portlens.llm.word_arrays import span_hashes, text_bytes

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Words remembered between batches by one worker, and bytes of text encoded at a time.
CACHED_WORDS = 1 << 20
CHUNK_BYTES = 1 << 22


@lru_cache(1)
def _char_classes() -> np.ndarray:
    """The class of every code point."""
    import regex

    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], np.uint32)
    everything = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, everything):
            classes[points[match.start() : match.end()]] = kind
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of valid UTF-8 belongs to."""
    table = _char_classes()
    out = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.uint32)
        more = (first >= 0xC0).astype(np.int64) + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0x3F >> more.astype(np.uint32))
        for k in range(1, 4):
            there = np.minimum(lead + k, len(data) - 1)
            point = np.where(k <= more, (point << 6) | (data[there] & 0x3F), point)
        kinds = table[point]
        for k in range(4):
            out[lead[more >= k] + k] = kinds[more >= k]
    return out


def split_pretokens(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where each word begins; ``at`` holds the texts' offsets in the bytes ``data``.

    A word is a run of letters, of digits or of other signs, with one space
    before it if there is one; white space besides that stands alone. English
    contractions such as ``'s`` are words of their own.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _byte_classes(data)
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    run = edge[:-1].copy()
    run[1:] |= kinds[1:] != kinds[:-1]
    solid = run & (kinds != SPACE)
    after_space = np.zeros(n, bool)
    after_space[1:] = (kinds[:-1] == SPACE) & ~edge[1:-1]
    begin = run & (kinds == SPACE)
    inner = np.flatnonzero(solid & after_space)  # a word after white space of its text
    last = inner - 1  # the white space's last character
    for _ in range(3):
        last -= (data[last] & 0xC0) == 0x80
    begin[last] = True
    joined = data[inner - 1] == 0x20
    begin[np.flatnonzero(solid & ~after_space)] = True
    begin[inner[~joined]] = True

    quote = np.flatnonzero(begin & (data == ord("'")))
    if len(quote):
        limit = np.concatenate([at, [n]])[np.searchsorted(at, quote, "right")]
        byte = lambda k: np.where(quote + k < limit, data[np.minimum(quote + k, n - 1)], 0)
        one, two = byte(1), byte(2)
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        short = np.isin(one, list(b"stmd"))
        begin[quote[long | short] + 1] = False
        rest = np.concatenate([quote[short] + 2, quote[long] + 3])
        end = np.concatenate([limit[short], limit[long]])
        rest = rest[rest < end]
        begin[rest[kinds[rest] == LETTER]] = True
    return np.flatnonzero(begin)


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if it prints, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class BpeCodec:
    """Encodes and decodes batches of texts with one vocabulary file.

    With ``library`` set, the tokenizers library encodes the distinct words
    instead of the trie walk; ids are the same.
    """

    def __init__(self, description: dict, library: bool = False) -> None:
        if library:
            from tokenizers import Tokenizer

            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
            self.library = Tokenizer.from_str(json.dumps(description))
            self.library.no_truncation()
            self.library.no_padding()
            self.encode_words = self._encode_by_library
        letters = _byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        model = description["model"]
        self.special = {t["content"]: t["id"] for t in description.get("added_tokens", [])}
        vocabulary = {spell(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.ids = vocabulary
        self.beginnings = {t[:k] for t in vocabulary for k in range(len(t) + 1)}
        self.steps: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # rank, left and right of each merged token
        for rank, (left, right) in enumerate(merges):
            a, b = spell(left), spell(right)
            pair = vocabulary[a], vocabulary[b]
            self.merge_rank[pair] = rank
            self.parts.setdefault(vocabulary[a + b], (rank, *pair))
        self.may_follow: dict[int, bool] = {}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        spelled = [b""] * size
        for piece, i in vocabulary.items():
            spelled[i] = piece
        for piece, i in self.special.items():
            spelled[i] = piece.encode()
        self.token_data = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_at = np.concatenate([[0], np.cumsum([len(x) for x in spelled])])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.flat_at = np.zeros(1, np.int64)

    def _fits(self, left: int, right: int) -> bool:
        """Whether BPE leaves two adjacent tokens as they are.

        Undoes the merges that built them, latest first: the pair that then
        meets at the border must not have been due before the undone merge.
        """
        merged, limit = self.parts.get, len(self.merge_rank)
        a, b = left, right
        while True:
            rank = self.merge_rank.get((a, b))
            if rank is not None and rank < limit:
                return False
            of_a, of_b = merged(a), merged(b)
            if of_a is None and of_b is None:
                return True
            if of_b is None or of_a is not None and of_a[0] > of_b[0]:
                limit, a = of_a[0], of_a[2]
            else:  # equal merges go from left to right, so one across the border would come first
                limit, b = of_b[0] + 1, of_b[1]

    def _step(self, tail: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """For a text that ends in ``tail``: the longest end that begins a token, and all tokens it ends in."""
        while tail not in self.beginnings:
            tail = tail[1:]
        return tail, [(self.ids[tail[k:]], len(tail) - k) for k in range(len(tail)) if tail[k:] in self.ids]

    def encode_words(self, words: Sequence[bytes]) -> Iterable[list[int]]:
        """Token ids of each word; words must be sorted."""
        steps, memo = self.steps, self.may_follow
        # For each prefix of the word at hand: its last token, that token's length, and the end still open.
        tokens, sizes, tails = [], [], [b""]
        before = b""
        for word in words:
            keep, most = 0, min(len(word), len(before))
            while keep < most and word[keep] == before[keep]:
                keep += 1
            del tokens[keep:], sizes[keep:], tails[keep + 1 :]
            tail = tails[-1]
            for end in range(keep + 1, len(word) + 1):
                tail += word[end - 1 : end]
                found = steps.get(tail)
                if found is None:
                    found = steps[tail] = self._step(tail)
                tail, ends = found
                for token, size in ends:
                    if size == end:
                        break
                    pair = tokens[end - size - 1] << 32 | token
                    fits = memo.get(pair)
                    if fits is None:
                        fits = memo[pair] = self._fits(tokens[end - size - 1], token)
                    if fits:
                        break
                tokens.append(token)
                sizes.append(size)
                tails.append(tail)
            out, end = [], len(word)
            while end:
                out.append(tokens[end - 1])
                end -= sizes[end - 1]
            yield out[::-1]
            before = word

    def _encode_by_library(self, words: Sequence[bytes]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        order = sorted(range(len(words)), key=words.__getitem__)
        found = list(self.encode_words([words[i] for i in order]))
        first = len(self.flat_at) - 1
        self.known.update((hashes[i], first + k) for k, i in enumerate(order))
        self.flat = np.concatenate([self.flat, np.array([t for x in found for t in x], np.uint32)])
        self.flat_at = np.concatenate([self.flat_at, self.flat_at[-1] + np.cumsum([len(x) for x in found])])

    def _encode_plain(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = split_pretokens(data, at)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHED_WORDS:
            self._forget()
        new = [k for k, h in enumerate(hashes.tolist()) if h not in self.known]
        if new:
            whole = data.tobytes()
            self._learn(hashes[new].tolist(), [whole[starts[i] : ends[i]] for i in where[new]])
        word = np.fromiter(map(self.known.__getitem__, hashes.tolist()), np.int64, len(hashes))[back]
        counts = self.flat_at[word + 1] - self.flat_at[word]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.flat[np.repeat(self.flat_at[word] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, at)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset of each text's first; NULL counts as empty."""
        held = [pc.fill_null(pc.match_substring(texts, s), False).to_numpy(zero_copy_only=False) for s in self.special]
        held = np.flatnonzero(np.logical_or.reduce(held)) if held and len(texts) else []
        if not len(held):
            data, at = text_bytes(texts)
            ids, bounds, first = [], [np.zeros(1, np.int64)], 0
            while first < len(at) - 1:  # a few MB at a time, but no text is cut
                last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
                part, ends = self._encode_plain(data[at[first] : at[last]], at[first : last + 1] - at[first])
                ids.append(part)
                bounds.append(ends[1:] + bounds[-1][-1])
                first = last
            return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate(bounds)
        # Special tokens written out in a text are single tokens: encode what lies between them.
        import regex

        cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        pieces, owner, marks = [], [], {}
        special = set(held.tolist())
        for i, text in enumerate(texts.to_pylist()):
            for k, piece in enumerate(cut.split(text) if i in special else [text]):
                if k % 2:
                    marks[len(pieces)] = self.special[piece]
                pieces.append("" if k % 2 else piece)
                owner.append(i)
        ids, bounds = self.encode(pa.array(pieces, pa.large_string()))
        ids = np.insert(ids, bounds[list(marks)], list(marks.values())).astype(np.uint32)
        sizes = np.diff(bounds)
        sizes[list(marks)] = 1
        return ids, np.concatenate([[0], np.cumsum(np.bincount(owner, sizes, len(texts)).astype(np.int64))])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of token ids; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""
        out = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = ids[a:b].astype(np.int64)
            counts = self.token_at[own + 1] - self.token_at[own]
            total = np.concatenate([[0], np.cumsum(counts)])
            data = self.token_data[np.repeat(self.token_at[own] - total[:-1], counts) + np.arange(total[-1])]
            out.append(data.tobytes().decode("utf-8", "replace"))
        return out


def read_vocabulary(path: str) -> str:
    """Text of a vocabulary file that the driver reads, from a local path or any file system's URI."""
    if "://" in path:
        system, path = pyarrow.fs.FileSystem.from_uri(path)
    else:
        system = pyarrow.fs.LocalFileSystem()
    with system.open_input_stream(path) as file:
        return file.read().decode()


@lru_cache(2)
def codec(description: str, library: bool = False) -> BpeCodec:
    """The codec for a vocabulary file's text; one is built per worker."""
    return BpeCodec(json.loads(description), library)

"""Replace personal data by surrogates of the same kind.

Surrogates come from a keyed permutation of all strings of the same format: a
digit stays a digit, a vowel a vowel of its script, a capital a capital. So the
same value gets the same surrogate in every document, two values never get the
same one, and none keeps its own, without a table of what was seen. Country
codes, card check digits, titles and the last letter of names, which often tell
gender, stay as they fit. A name is known by its title; its words are then
replaced wherever the same text mentions them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.llm.quality import COMMON_WORDS
from portlens.llm.word_arrays import small_batches

#: Letters that may stand for each other, by script and sound.
ALPHABETS = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñß",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
    "".join(map(chr, range(0x4E00, 0x9FA6))),
]
HEX = ["0123456789abcdef"]
ROUNDS = 8


@lru_cache(None)
def _places(hexadecimal: bool) -> dict[str, tuple[str, int]]:
    return {c: (letters, k) for letters in (HEX if hexadecimal else ALPHABETS) for k, c in enumerate(letters)}


def permute(numbers: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed permutation of all number lists below ``sizes`` that leaves none in its place.

    Two halves take turns in adding a keyed hash of the other. Between doing and
    undoing this, the whole moves on by one, so no list can stay what it was.
    """
    middle = len(sizes) // 2
    modulus = math.prod(sizes[:middle]), math.prod(sizes[middle:])

    def join(part: slice) -> int:
        value = 0
        for n, size in zip(numbers[part], sizes[part], strict=True):
            value = value * size + n
        return value

    halves = [join(slice(0, middle)), join(slice(middle, None))]

    def turn(k: int, sign: int) -> None:
        other = halves[1 - k % 2]
        digest = hashlib.blake2b(f"{k} {modulus} {other}".encode(), key=key[:64], digest_size=64).digest()
        side = k % 2
        # Long strings need more than one digest to reach every place.
        wide = int.from_bytes(digest * (1 + modulus[side].bit_length() // 448), "big")
        halves[side] = (halves[side] + sign * wide) % modulus[side]

    for k in range(ROUNDS):
        turn(k, 1)
    whole = (halves[0] * modulus[1] + halves[1] + 1) % (modulus[0] * modulus[1])
    halves[:] = divmod(whole, modulus[1])
    for k in reversed(range(ROUNDS)):
        turn(k, -1)
    out = []
    for value, part in ((halves[1], sizes[middle:]), (halves[0], sizes[:middle])):
        for size in reversed(part):
            value, n = divmod(value, size)
            out.append(n)
    return out[::-1]


def same_format(text: str, key: bytes, hexadecimal: bool = False) -> str:
    """The surrogate of a string; signs and letters of unknown scripts stay."""
    places = _places(hexadecimal)
    at = [i for i, c in enumerate(text) if c.lower() in places]
    if not at:
        return text
    known = [places[text[i].lower()] for i in at]
    new = permute([k for _, k in known], [len(letters) for letters, _ in known], key)
    out = list(text)
    for i, (letters, _), k in zip(at, known, new, strict=True):
        out[i] = letters[k].upper() if text[i] != text[i].lower() else letters[k]
    return "".join(out)


def luhn(digits: str) -> int:
    """The check digit that payment cards append to ``digits``."""
    doubled = [int(d) * (1 + (k % 2 == 0)) for k, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _email(found: str, key: bytes) -> str:
    body, dot, top = found.rpartition(".")
    return same_format(body.lower(), key) + dot + top


def _card(found: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", found)
    new = same_format(digits[:-1], key)
    # A number that passes the check still does; one that fails it still fails.
    new += str((luhn(new) + int(digits[-1]) - luhn(digits[:-1])) % 10)
    rest = iter(new)
    return re.sub(r"\d", lambda _: next(rest), found)


def _phone(found: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}(?=[ (.-])", found)
    kept = code.end() if code else 0
    rest = iter(same_format(re.sub(r"\D", "", found[kept:]), key))
    return found[:kept] + re.sub(r"\d", lambda _: next(rest), found[kept:])


def _address(found: str, key: bytes) -> str:
    return ".".join(map(str, permute([int(n) for n in found.split(".")], [256] * 4, key)))


def _name(found: str, key: bytes) -> str:
    return re.sub(r"\w{2,}", lambda m: same_format(m[0][:-1], key) + m[0][-1], found)


def _credential(found: str, key: bytes) -> str:
    return same_format(found, key, hexadecimal=re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", found) is not None)


_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|г-н|г-жа"
#: Kinds of personal data: the pattern, of which group ``v`` is replaced, and how. Earlier ones win.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str]]] = {
    "credential": (r"(?i:\b(?:token|secret|password|passwd|api_?key|access_?key)\b\s*[:=]\s*[\"']?)(?P<v>[\w+/=-]{8,})", _credential),
    "email": (r"(?<![\w.+-])(?P<v>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)", _email),
    "ip_address": (rf"(?<![\d.])(?P<v>(?:{_OCTET}\.){{3}}{_OCTET})(?!\.?\d)", _address),
    "card": (r"(?<![\w+.-])(?P<v>\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-])", _card),
    "phone": (r"(?<![\w+])(?P<v>\+\d[\d ().-]{6,17}\d|\(\d{2,5}\) ?\d[\d -]{4,10}\d|\d{3}[-. ]\d{3}[-. ]\d{4})(?!\w)", _phone),
    "name": (rf"\b(?:{_TITLES})\.? (?P<v>[^\W\d_a-z][^\W\d_]+(?: [^\W\d_a-z][^\W\d_]+)?)", _name),
}
#: Signs without which a text holds none of a kind, to pass over most texts quickly.
_HINTS = {"email": re.compile("@"), "ip_address": re.compile(r"\d\.\d"), "card": re.compile(r"\d{4}"), "phone": re.compile(r"[+(]\d|\d{3}")}
_PATTERNS = {kind: re.compile(pattern) for kind, (pattern, _) in KINDS.items()}
#: Words that may follow a title without being a name, or be a part of one that says nothing alone.
_NO_NAMES = {w for words in COMMON_WORDS.values() for w in words}


def _bare_names(text: str, titled: list[str]) -> Iterator[re.Match]:
    """Every mention of the words of ``titled`` names, with or without a title, also in capitals or with a genitive s."""
    words = {w for name in titled for w in re.findall(r"\w{2,}", name) if w.lower() not in _NO_NAMES}
    spellings = sorted({x for w in words for x in (w, w.upper(), w.capitalize())}, key=len, reverse=True)
    return re.finditer(rf"(?<!\w)(?P<v>{'|'.join(spellings)})(?=s?(?!\w))", text) if spellings else iter(())


def replace_in_text(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and the kind, place in the new text, surrogate and keyed digest of each."""
    spans: list[tuple[int, int, str]] = []
    taken = bytearray(len(text))

    def add(matches: Iterator[re.Match], kind: str) -> None:
        for match in matches:
            start, end = match.span("v")
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                spans.append((start, end, kind))

    for kind, pattern in _PATTERNS.items():
        if kind in _HINTS and not _HINTS[kind].search(text):
            continue
        add(pattern.finditer(text), kind)
    add(_bare_names(text, [text[s:e] for s, e, kind in spans if kind == "name"]), "name")
    out, done, length, report = [], 0, 0, []
    for start, end, kind in sorted(spans):
        value = text[start:end]
        new = KINDS[kind][1](value, hashlib.blake2b(kind.encode(), key=key[:64]).digest())
        out += [text[done:start], new]
        length += start - done
        digest = hashlib.blake2b(f"{kind} {value.lower() if kind in ('email', 'name') else value}".encode(), key=key[:64], digest_size=12).hexdigest()
        report.append({"kind": kind, "start": length, "surrogate": new, "value_digest": digest})
        length += len(new)
        done = end
    return "".join([*out, text[done:]]) if spans else text, report


def replace_private_data(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with personal data in ``text_column`` replaced, and ``replaced``.

    ``replaced`` lists each surrogate's ``kind``, ``start`` in the new text,
    ``surrogate``, and a keyed ``value_digest`` of what it stands for. Texts
    without personal data stay as they are, as do NULL ones. Repeated rows come
    out alike; an empty table gives an empty result. A column named ``replaced``
    is overwritten.
    """
    docs = docs.drop("replaced")
    names = docs.columns
    column = names.index(text_column)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("surrogate", pa.string()), ("value_digest", pa.string())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            rows = [replace_in_text(t, key) if t else (t, []) for t in batch.column(column).to_pylist()]
            out = batch.set_column(column, text_column, pa.array([t for t, _ in rows], batch.column(column).type))
            yield out.append_column("replaced", pa.array([r for _, r in rows], kind))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(replace, f"{schema}, replaced array<struct<kind:string,start:int,surrogate:string,value_digest:string>>")


def colliding_surrogates(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several values anywhere in a corpus, or values with several surrogates; none, if all is well."""
    found = replaced.select(F.explode("replaced").alias("r")).select("r.kind", F.lower("r.surrogate").alias("surrogate"), "r.value_digest").distinct()
    several = lambda key, other: found.groupBy("kind", F.col(key).alias("shared")).agg(F.count(other).alias("n")).where("n > 1")
    return several("surrogate", "value_digest").union(several("value_digest", "surrogate"))

"""Quality rules: count-based ones, and divergence from what a language usually looks like.

Each document gets two histograms: how its characters spread over classes
(lower case, upper case, digits, white space, sentence punctuation, the rest)
and how its words spread over the common words of its language. A reference
for each language is the same histogram summed over all documents. A document
whose Jensen-Shannon distance to its reference is too large reads unlike
running text and is rejected, if it is long enough for the histogram to mean
something.

Everything is built-in SQL functions on one row at a time; only the references
(one row per language of ``COMMON_WORDS``, and one for all others) are gathered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words by language code.
COMMON_WORDS = {
    "de": ["der", "die", "und", "den", "das", "von", "zu", "mit", "sich", "auf", "für", "ist"],
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "was", "on", "with", "as"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "se", "las", "por", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
OTHER = "other"
#: Character classes besides lower case, white space and the rest, as patterns.
CLASSES = [r"\p{Lu}+", r"\p{Nd}+", r"[.,;:?'()\"-]+"]


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules. Distances run from 0 (same shares) to 1 (nothing in common)."""

    least_words: int = 50
    most_repeated_percent: int = 50
    most_class_distance: float = 0.25
    least_chars: int = 200
    most_word_distance: float = 0.27
    least_words_for_distance: int = 100


def _language(lang: Column) -> Column:
    return F.when(lang.isin(*COMMON_WORDS), lang).otherwise(OTHER)


def split_on_space(text: Column) -> Column:
    """The words of a text: what lies between ASCII white space."""
    for c in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _histograms(docs: DataFrame, *also: Column) -> DataFrame:
    """Input columns with counts of characters and words, and what ``also`` makes of ``_words``.

    The word array itself goes no further: each later step would copy it.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    docs = docs.select(*columns, F.coalesce("text", F.lit("")).alias("_text"), _language(F.col("lang")).alias("_language"))
    # Lower-case letters and white space are most of a text: the other classes are counted in what is left.
    docs = docs.select("*", split_on_space(F.col("_text")).alias("_words"), F.regexp_replace("_text", r"[\p{Ll}\x20\x09-\x0D]+", "").alias("_marks"))
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    lists = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    docs = docs.select(
        *columns, "_text", "_marks", "_language",
        F.size("_words").cast("long").alias("_n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("_word_chars"),
        F.length("_text").cast("long").alias("_n_chars"),
        F.length("_marks").cast("long").alias("_n_marks"),
        F.filter("_words", lambda w: w.isin(every)).alias("_known"),
        F.coalesce(lists[F.col("_language")], F.array().cast("array<string>")).alias("_list"),
        *[(F.length("_marks") - F.length(F.regexp_replace("_marks", F.lit(p), F.lit("")))).cast("long").alias(f"_class{k}") for k, p in enumerate(CLASSES)],
        *also,
    )
    named = [F.col(f"_class{k}") for k in range(len(CLASSES))]
    found = F.transform("_list", lambda w: (F.size("_known") - F.size(F.array_remove("_known", w))).cast("long"))
    return docs.withColumns({
        "_classes": F.array(*named, F.col("_n_marks") - sum(named[1:], named[0]), F.col("_word_chars") - F.col("_n_marks"), F.col("_n_chars") - F.col("_word_chars")),
        "_common": found,
    }).drop("_known", "_list")


def language_references(docs: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Class and common-word shares of each language over all documents.

    At most one row per known language and one for the others reaches the driver.
    """
    parts = _histograms(docs.select("text", "lang")).select("_language", "_classes", "_common", "_n_words")
    n_classes, n_common = len(CLASSES) + 3, max(map(len, COMMON_WORDS.values()))
    rows = parts.groupBy("_language").agg(
        *[F.sum(F.get("_classes", F.lit(k))).alias(f"a{k}") for k in range(n_classes)],
        *[F.sum(F.get("_common", F.lit(k))).alias(f"b{k}") for k in range(n_common)],
        F.sum("_n_words").alias("words"),
    ).collect()

    def shares(row, name: str, n: int, total: int) -> list[float]:
        return [(row[f"{name}{k}"] or 0) / max(1, total) for k in range(n)]

    return {
        r["_language"]: (shares(r, "a", n_classes, sum(r[f"a{k}"] or 0 for k in range(n_classes))), shares(r, "b", n_common, r["words"]))
        for r in rows
    }


def jensen_shannon(counts: Column, total: Column, shares: Column) -> Column:
    """Distance between a histogram and reference shares: root of the divergence in bits.

    What ``counts`` lack to ``total``, and ``shares`` to 1, is one more class.
    ``total`` must be a plain column: it is read once per class.
    """

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    # Runs over the classes with the sum so far and the shares not yet seen.
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("p"), F.lit(1.0).alias("q"))
    pairs = F.zip_with(counts, shares, lambda c, q: F.struct((F.coalesce(c, F.lit(0)) / F.greatest(total, F.lit(1))).alias("p"), F.coalesce(q, F.lit(0.0)).alias("q")))
    step = lambda a, x: F.struct((a["sum"] + part(x["p"], x["q"])).alias("sum"), (a["p"] - x["p"]).alias("p"), (a["q"] - x["q"]).alias("q"))
    # Rounding may leave a rest of about 1e-16 where there is none.
    rest = lambda x: F.when(x > 1e-12, x).otherwise(0.0)
    return F.sqrt(F.greatest(F.aggregate(pairs, start, step, lambda a: a["sum"] + part(rest(a["p"]), rest(a["q"]))) / 2, F.lit(0.0)))


def window_hashes(words: str) -> Column:
    """A 64-bit hash of every run of three words."""
    n = F.size(words)
    return F.when(
        n >= 3,
        F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))),
    ).otherwise(F.array().cast("array<bigint>"))


def repeated_window_words(docs: DataFrame) -> DataFrame:
    """Turn ``_windows`` into ``_repeated``: words inside a 3-word window that the text holds twice or more.

    Only texts with a repeated window go on to the sort that finds which words
    the repeated ones cover.
    """
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    docs = docs.withColumn("_sorted", F.when(some, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(none)).drop("_windows")
    # `get` is NULL outside the array, and NULL or TRUE is TRUE.
    same = lambda x, i: F.coalesce((F.get("_sorted", i - 1)["h"] == x["h"]) | (F.get("_sorted", i + 1)["h"] == x["h"]), F.lit(False))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", same), lambda x: x["i"]))).drop("_sorted")
    # Each start covers three words, less what the start before it covers already.
    fresh = F.transform("_starts", lambda p, i: F.least(F.lit(3), F.coalesce(p - F.get("_starts", i - 1), F.lit(3))))
    return docs.withColumn("_repeated", F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x)).drop("_starts")


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """All columns of ``docs`` with its rule figures and ``kept`` in a struct ``quality``.

    Reads ``text`` and ``lang``. A NULL text has no words and fails the word
    count; a NULL or unknown language is compared with the other such documents
    by character classes alone. Repeated rows are judged alike. An empty table
    gives an empty result. Input columns must not begin with an underscore.
    """
    references = language_references(docs)
    columns = docs.columns
    rows = repeated_window_words(_histograms(docs, window_hashes("_words").alias("_windows")))

    def reference(which: int) -> Column:
        pairs = [x for lang, shares in references.items() for x in (F.lit(lang), F.array(*map(F.lit, shares[which])))]
        return F.create_map(*pairs)[F.col("_language")] if pairs else F.array().cast("array<double>")

    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.col("_n_words")
    rows = rows.withColumns({
        "_lines": lines,
        "_class_distance": jensen_shannon(F.col("_classes"), F.col("_n_chars"), reference(0)),
        "_word_distance": F.when(F.col("_language") != OTHER, jensen_shannon(F.col("_common"), n, reference(1))).otherwise(0.0),
        "_failed": (n < rules.least_words) | (100 * F.col("_repeated") > rules.most_repeated_percent * n),
    })
    unlike = ((F.col("_n_chars") >= rules.least_chars) & (F.col("_class_distance") > rules.most_class_distance)) | (
        (n >= rules.least_words_for_distance) & (F.col("_word_distance") > rules.most_word_distance)
    )
    quality = F.struct(
        n.alias("n_words"),
        F.col("_word_chars").alias("word_chars"),
        F.length(F.regexp_replace("_marks", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"),
        F.col("_failed").alias("base_failed"),
        (~F.col("_failed") & ~unlike).alias("kept"),
        F.col("_class_distance").alias("class_distance"),
        F.col("_word_distance").alias("word_distance"),
    )
    # A filter on the verdict would be pushed into every step above and repeat them; it stops at a generator.
    return rows.select(*[F.col(f"`{c}`") for c in columns], F.explode(F.array(quality)).alias("quality"))

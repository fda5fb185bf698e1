"""Find secrets in texts, with a random forest that sorts out what only looks like one.

Candidates are long words of letters, digits and the signs of common encodings.
Each is described by its length, how its characters change between letters,
digits and capitals, how much of it ordinary words cover, the document's path
or source, and the words before it. A forest trained on labelled findings
then says how likely it is a secret.

All of it is DataFrame functions and Spark's own learning library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.llm.quality import COMMON_WORDS, split_on_space

LEAST_LENGTH = 16
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|credential|auth)"
SAMPLE_PATHS = r"(?i)(test|example|sample|doc|fixture|mock)"
#: Frequent pieces of ordinary words in the languages of ``COMMON_WORDS``.
WORD_PIECES = ["tion", "ing", "ent", "eur", "eux", "heit", "keit", "lich", "schen", "ung", "ment", "mente", "ado", "ción", "er", "en", "es", "on", "th", "ou", "ed", "re", "an"]
FEATURES = ["length", "digit_share", "changes", "capital_changes", "word_share", "distinct_share", "sample_path", "credential_before", "assigned"]
#: Labelled findings used for training at most.
MOST_LABELLED = 20_000


def _share(text: Column, pattern: str) -> Column:
    """Share of a string's characters that matches of ``pattern`` cover."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def describe(findings: DataFrame) -> DataFrame:
    """Add the features to rows with ``candidate``, ``before`` (the two words before it) and ``path``."""
    c, before = F.col("candidate"), F.coalesce("before", F.lit(""))
    pieces = "(?i)(" + "|".join(sorted({*WORD_PIECES, *(w for words in COMMON_WORDS.values() for w in words if len(w) > 2)}, key=len, reverse=True)) + ")"
    number = lambda x: F.coalesce(x.cast("double"), F.lit(0.0))
    return findings.withColumns({
        "length": number(F.length(c)),
        "digit_share": number(_share(c, "[0-9]")),
        "changes": number(F.regexp_count(c, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) / F.length(c)),
        "capital_changes": number(F.regexp_count(c, F.lit("[a-z][A-Z]")) / F.length(c)),
        "word_share": number(_share(c, pieces)),
        "distinct_share": number(F.size(F.array_distinct(F.split(c, ""))) / F.length(c)),
        "sample_path": number(F.col("path").rlike(SAMPLE_PATHS)),
        "credential_before": number(before.rlike(CREDENTIAL_WORDS)),
        "assigned": number(before.rlike(r"[:=]$")),
    })


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """``id``, ``word_at``, ``candidate``, ``before`` and ``path`` of every word that may hold a secret."""
    words = docs.select(F.col(id_column).alias("id"), F.col(path_column).cast("string").alias("path"), split_on_space(F.coalesce(text_column, F.lit(""))).alias("words"))
    at = F.filter(F.transform("words", lambda w, i: F.when((F.length(w) >= LEAST_LENGTH) & w.rlike(CANDIDATE), i)), lambda i: i.isNotNull())
    found = words.withColumn("at", at).where(F.size("at") > 0)
    found = found.select("id", "path", F.explode(F.transform("at", lambda i: F.struct(
        i.alias("word_at"), F.get("words", i).alias("word"), F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("before"),
    ))).alias("f")).select("id", "path", "f.*")
    # Key and value may be one word: what stands before the value then counts as text before it.
    inside = F.regexp_extract("word", rf"^(.*?)[\"']?({CANDIDATE})", 1)
    value = F.regexp_extract("word", r"[:=][\"']?(" + CANDIDATE + ")", 1)
    candidate = F.when(value != "", value).otherwise(F.regexp_extract("word", CANDIDATE, 0))
    return found.select("id", "word_at", candidate.alias("candidate"), F.rtrim(F.concat_ws(" ", "before", F.when(value != "", F.lit("=")).otherwise(inside))).alias("before"), "path")


def train_filter(labelled: DataFrame, trees: int = 30, depth: int = 6, seed: int = 7) -> PipelineModel:
    """Fit the forest to findings with ``label`` 1.0 (a secret) or 0.0.

    Uses at most ``MOST_LABELLED`` rows, chosen by hash. Both labels must occur.
    """
    rows = labelled.orderBy(F.xxhash64("candidate", "before", "path", "label")).limit(MOST_LABELLED)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(describe(rows).select("label", *FEATURES))


def scan_secrets(docs: DataFrame, model: PipelineModel, least_probability: float = 0.5, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """Every candidate of every text, with its ``probability`` of being a secret and ``is_secret``.

    Returns ``id_column``, ``word_at`` (its word's position from 0),
    ``candidate``, ``before`` and the two verdicts. NULL and empty texts hold no
    candidate; a NULL path counts as an ordinary one. Repeated rows are scanned
    each time; an empty table gives no rows.
    """
    rows = model.transform(describe(find_candidates(docs, id_column, text_column, path_column)))
    probability = vector_to_array("probability")[1]
    return rows.select(F.col("id").alias(id_column), "word_at", "candidate", "before", probability.alias("probability"), (probability >= least_probability).alias("is_secret"))

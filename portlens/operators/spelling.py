"""Names that differ by one or two edits, found by the parts that edits leave whole.

An edit inserts, deletes or replaces one character. Of a name cut into three
parts, two edits leave at least one part as it was, moved by two characters at
most. So only names that share such a part are compared; none within two edits
is missed, and no group of names is paired with itself in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
PARTS = MOST_EDITS + 1


def _part(length: Column, part: Column) -> tuple[Column, Column]:
    start = F.floor(length * part / PARTS)
    return start, F.floor(length * (part + 1) / PARTS) - start


def close_spellings(words: DataFrame, names: DataFrame, group: str, word: str, name: str) -> DataFrame:
    """Each ``word`` with every ``name`` of the same ``group`` within two edits: ``group, word, name, edits``.

    Characters are code points and compare exactly. Rows with a NULL have no match.
    """
    parts = F.array(*[F.lit(k) for k in range(PARTS)])
    text = lambda column, start, size: F.substring(F.col(column), (start + 1).cast("int"), size.cast("int"))
    start, size = _part(F.col("_length"), F.col("_part"))
    held = names.select(group, name).distinct().withColumn("_length", F.length(name)).withColumn("_part", F.explode(parts))
    held = held.withColumn("_text", text(name, start, size))
    sizes = F.sequence(F.greatest(F.length(word) - MOST_EDITS, F.lit(0)), F.length(word) + MOST_EDITS)
    moves = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    asked = words.select(group, word).distinct().withColumn("_length", F.explode(sizes)).withColumn("_part", F.explode(parts)).withColumn("_move", F.explode(moves))
    begin = start + F.col("_move")
    asked = asked.where((begin >= 0) & (begin + size <= F.length(word))).withColumn("_text", text(word, begin, size)).drop("_move").distinct()
    pairs = asked.join(held, [group, "_length", "_part", "_text"]).select(group, word, name).distinct()
    return pairs.withColumn("edits", F.levenshtein(word, name, MOST_EDITS)).where(F.col("edits") >= 0)

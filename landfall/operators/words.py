"""Word counts over a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are maximal runs of Unicode letters; everything else separates them.
NON_LETTERS = r"[^\p{L}]+"


def word_count(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct word with its number of occurrences; case is kept.

    The count is a plain ``groupBy``, so Spark combines counts inside each task
    before the shuffle and a very common word costs one row per task.
    """
    words = df.select(F.explode(F.split(F.col(text), NON_LETTERS, -1)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_lines(counts: DataFrame) -> DataFrame:
    """Render counts as ``word: count`` text lines."""
    return counts.select(F.concat(F.col("word"), F.lit(": "), F.col("count").cast("string")).alias("value"))

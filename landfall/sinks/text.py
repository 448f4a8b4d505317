"""Text sinks: a column of lines written as unordered shards of a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, out_dir: str, column: str = "value") -> None:
    """Write one UTF-8 line per row, each ending in ``\\n``, into a new folder.

    Shard count and names are Spark's; the folder is committed (``_SUCCESS``)
    only when every shard is written.  An existing folder is an error, never a
    merge.
    """
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(out_dir)

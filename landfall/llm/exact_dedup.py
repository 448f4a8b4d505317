"""Exact deduplication of documents as a stream with keyed state on disk.

Arriving documents are logged as (digest, identifier, content locator).  A
Structured Streaming aggregation keeps, for each digest and without expiry, how
many documents had it, which of them stays and where its content lies; the
state lives in RocksDB and is checkpointed with the stream.  Documents that hit
a digest seen before are then compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.shared import stored, work_folder

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Hundreds of small state stores otherwise reserve megabytes of disk each.
PREALLOCATE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Group documents with identical texts; of each group the row with the largest id stays.

    Returns one row per input row: ``id, keep_id, group_size, kept, digest, locator``.
    A null text counts as empty.  A null id sorts below all others.  Of repeated
    rows with the same id and text exactly one is kept.  An empty table gives an
    empty result.  Only the two named columns are read.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.input_file_name().alias("locator"))
    arrivals = stored(texts.select("id", digest(F.col("text")).alias("digest"), "locator",
                                   F.monotonically_increasing_id().alias("row")), f"{folder}/arrivals")
    groups = _seen_digests(spark, arrivals, folder)

    hits = groups.where("n > 1")
    members = arrivals.join(hits.select("digest"), "digest", "left_semi").select("id", "locator", "digest").distinct()
    contents = members.join(texts, members.id.eqNullSafe(texts.id) & (members.locator == texts.locator)) \
        .select(members.id, members.locator, "digest", "text").where(digest(F.col("text")) == F.col("digest"))
    clashes = stored(contents.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                     .where("low <> high").select("digest"), f"{folder}/clashes")
    found = arrivals.join(groups, "digest")
    if not clashes.isEmpty():
        found = found.join(clashes, "digest", "left_anti").unionByName(_by_content(arrivals, contents, clashes))
    return found.select("id", F.col("last.id").alias("keep_id"), F.col("n").alias("group_size"),
                        (F.col("row") == F.col("last.row")).alias("kept"), "digest", "locator")


def _seen_digests(spark: SparkSession, arrivals: DataFrame, folder: str) -> DataFrame:
    """Run the logged arrivals through the keyed state: per digest the row count and the row that stays."""
    seen = (spark.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals").groupBy("digest")
            .agg(F.count("*").alias("n"), F.max(F.struct("id", "row", "locator")).alias("last")))

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/seen/batch={number}")

    before = spark.conf.get(STATE_STORE), spark.conf.get(PREALLOCATE, "true")
    spark.conf.set(STATE_STORE, ROCKSDB)
    spark.conf.set(PREALLOCATE, "false")
    try:
        (seen.writeStream.outputMode("update").foreachBatch(keep).trigger(availableNow=True)
         .option("checkpointLocation", f"{folder}/state").start().awaitTermination())
    finally:
        spark.conf.set(STATE_STORE, before[0])
        spark.conf.set(PREALLOCATE, before[1])
    if arrivals.isEmpty():
        return arrivals.groupBy("digest").agg(F.count("*").alias("n"),
                                              F.max(F.struct("id", "row", "locator")).alias("last"))
    latest = spark.read.schema(seen.schema).parquet(f"{folder}/seen")
    return latest.groupBy("digest").agg(F.max(F.struct("n", "last")).alias("s")).select("digest", "s.n", "s.last")


def _by_content(arrivals: DataFrame, contents: DataFrame, clashes: DataFrame) -> DataFrame:
    """Groups by whole text for digests that different texts share."""
    texts = contents.join(clashes, "digest", "left_semi").distinct()
    rows = arrivals.alias("a").join(texts.alias("t"), F.col("a.id").eqNullSafe(F.col("t.id"))
                                    & (F.col("a.digest") == F.col("t.digest"))
                                    & (F.col("a.locator") == F.col("t.locator"))).select("a.*", "t.text")
    groups = rows.groupBy("text").agg(F.count("*").alias("n"), F.max(F.struct("id", "row", "locator")).alias("last"))
    return rows.join(groups, "text").select("digest", "id", "locator", "row", "n", "last")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, with all their columns."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select(F.col("id").alias("_id"), "digest")
    keyed = docs.withColumn("_digest", text_digest(F.coalesce(F.col(text_col), F.lit(""))))
    return (keyed.join(kept, keyed[id_col].eqNullSafe(kept["_id"]) & (keyed["_digest"] == kept["digest"]), "left_semi")
            .dropDuplicates([id_col, "_digest"]).drop("_digest"))


def documents_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents, with the one that stays of each group."""
    found = exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))

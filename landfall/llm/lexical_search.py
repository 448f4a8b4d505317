"""Ranked lexical search: the best documents for each query, term by term with limited accumulators.

Every document is scored against every query, in blocks of documents that hold
posting lists for the queries' terms alone.  Within a block a query's terms are
taken rarest first, each adding to one accumulator per document.  New
accumulators stop once the terms that are left cannot lift an unseen document
to the score in the last rewarded place; documents seen before still get all of
theirs, so the scores are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.shared import stored, work_folder

#: ASCII capitals become small letters and all other ASCII but letters and digits becomes a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Query terms searched for in one pass over the documents; more queries take more passes.
TERMS_AT_ONCE = 1_000_000
COUNTED = "id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "query int, query_id long, id long, score long"
#: Stands for a null document id, which ranks after all others.
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """The text's terms in order."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _count_terms(numbers):
    """Each document's length and how often it has each numbered term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["id", "n_terms", "terms", "counts"])

    return run


class Postings:
    """The posting lists of a block of documents, with each posting's share of a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = batch.column(0).fill_null(NO_ID).to_numpy()
        lists, tf = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
        terms = lists.flatten().to_numpy()
        docs = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        length = 25 + 75 * batch.column(1).to_numpy() * n_docs // n_terms
        shares = weights[terms] * (10**9 * tf // (1000 * tf + 8 * length[docs]))
        order = np.argsort(terms, kind="stable")
        self.docs, self.shares = docs[order], shares[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), dtype=np.int64)
        held = np.flatnonzero(np.diff(self.bounds))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.shares, self.bounds[held])

    def scores(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int) -> np.ndarray:
        """Exact scores of all documents that may reach the best ``k`` and ``floor``; others may lack some terms.

        ``terms`` come rarest first, each counting ``repeats`` times.
        """
        held = self.most[terms] > 0
        terms, repeats = terms[held], repeats[held]
        rest = np.cumsum((repeats * self.most[terms])[::-1])[::-1]
        sums, creating = np.zeros(len(self.ids), dtype=np.int64), True
        for term, times, reachable in zip(terms, repeats, rest):
            if creating and len(sums) >= k:
                creating = reachable >= max(floor, np.partition(sums, -k)[-k])
            elif creating:
                creating = reachable >= floor
            at = slice(self.bounds[term], self.bounds[term + 1])
            docs, shares = self.docs[at], self.shares[at]
            if not creating:
                seen = sums[docs] > 0
                docs, shares = docs[seen], shares[seen]
            sums[docs] += times * shares
        return sums


def _rank_blocks(asked, n_docs: int, n_terms: int, k: int):
    """The best ``k`` documents of a partition for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = asked.value
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(queries)
        for batch in batches:
            block = Postings(batch, weights, n_docs, n_terms)
            for number, (_, terms, repeats) in enumerate(queries):
                scores, ids = best[number]
                sums = block.scores(terms, repeats, k, scores[-1] if len(scores) == k else 1)
                new = np.flatnonzero(sums >= (scores[-1] if len(scores) == k else 1))
                if len(new):
                    scores, ids = np.concatenate([scores, sums[new]]), np.concatenate([ids, block.ids[new]])
                    first = np.lexsort((ids, -scores))[:k]
                    best[number] = scores[first], ids[first]
        for number, ((query_id, _, _), (scores, ids)) in enumerate(zip(queries, best)):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(ids), pa.int32()), pa.array([query_id] * len(ids), pa.int64()),
                     pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "query_id", "id", "score"])

    return run


def _in_groups(queries: Iterator, limit: int) -> Iterator[list[tuple[int | None, Counter]]]:
    """The queries with their terms, cut into groups of at most ``limit`` terms or one query."""
    group, size = [], 0
    for query_id, text in queries:
        terms = Counter(terms_of(text))
        if group and size + len(terms) > limit:
            yield group
            group, size = [], 0
        group.append((query_id, terms))
        size += len(terms)
    yield group


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` highest-scoring documents of each query.

    Terms are runs of letters and digits, where all characters beyond ASCII
    count as letters and only A-Z is lower-cased.  With N documents that have
    terms, L terms in them, n in one document and df documents holding a term,
    its weight w is ``floor(1000 ln((2N+2)/(2df+1)))``, m is
    ``25 + 75nN div L``, and each time that a query has the term it adds
    ``w ((10^9 tf) div (1000 tf + 8m))``.

    Returns ``query_id, rank, id, score``; equal scores rank by ascending id, a
    null id last, and scores of 0 are left out.  Null and empty texts match
    nothing.  Repeated documents rank each; repeated rows of a query count once,
    but different queries under one id are ranked apart.  An empty table on
    either side gives an empty result.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "search")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long"), query_text_col).distinct()
    found = None
    for turn, group in enumerate(_in_groups(asked.toLocalIterator(), terms_at_once)):
        part = _search_group(spark, texts, group, k, f"{folder}/{turn}")
        found = part if found is None else found.unionByName(part)
    return found


def _search_group(spark: SparkSession, texts: DataFrame, group: list, k: int, folder: str) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted({term for _, terms in group for term in terms}))}
    counted = stored(texts.mapInArrow(_count_terms(spark.sparkContext.broadcast(numbers)), COUNTED), folder)
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row for each term of this group's queries, whatever the number of documents.
    held = np.zeros(len(numbers), dtype=np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[term] = df
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    queries = []
    for query_id, terms in group:
        own = np.array([numbers[term] for term in terms], dtype=np.int64)
        repeats = np.array(list(terms.values()), dtype=np.int64)
        rarest = np.argsort(held[own], kind="stable")
        queries.append((query_id, own[rarest], repeats[rarest]))
    ranked = counted.where(F.size("terms") > 0).mapInArrow(
        _rank_blocks(spark.sparkContext.broadcast((weights, queries)), n_docs, max(n_terms, 1), k), FOUND)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return ranked.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best-matching documents for the text of each benchmark item."""
    found = search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")

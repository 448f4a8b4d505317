import hashlib

from pyspark.sql import functions as F

from landfall.llm.exact_dedup import drop_exact_copies, exact_copies

ROWS = [(1, "same text"), (2, "Same text"), (3, "same text"), (4, None), (5, ""), (6, "same text "),
        (7, "é" * 50_000), (8, "é" * 50_000), (9, "é"), (10, "é"), (11, "twice"), (11, "twice"), (None, "same text")]


def test_groups_match_brute_force(spark):
    found = exact_copies(spark.createDataFrame(ROWS, "doc_id long, text string")).collect()
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    expected = sorted((str(i), max(x for x in groups[t or ""] if x), len(groups[t or ""]),
                       hashlib.sha256((t or "").encode()).hexdigest()) for i, t in ROWS)
    assert sorted((str(r.id), r.keep_id, r.group_size, r.digest) for r in found) == expected
    assert sorted(r.id for r in found if r.kept) == [2, 3, 5, 6, 8, 9, 10, 11]


def test_texts_that_share_a_digest_stay_apart(spark):
    """A one-character digest makes different texts collide."""
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 20).alias("text"))
    found = exact_copies(docs, digest=lambda c: F.substring(F.sha2(c.cast("binary"), 256), 1, 1)).collect()
    assert {(r.id, r.keep_id, r.group_size) for r in found} == {(i, 40 + i % 20, 3) for i in range(60)}


def test_kept_documents_have_their_own_columns(spark):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in ROWS], "doc_id long, text string, digest string, id long")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 8, 9, 10, 11]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(docs).count() == drop_exact_copies(docs).count() == 0

import math
import random
import re
from collections import Counter

import pytest

from landfall.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def slow_search(docs, queries, k):
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = set()
    for query, text in queries:
        scores = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found |= {(query, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("terms_at_once", [1_000_000, 150])
def test_ranks_equal_those_of_scoring_every_document(spark, terms_at_once):
    draw = random.Random(3)
    vocabulary = ["der", "Größe", "ÉTÉ", "été", "a1", "x", "漢字", "don't", "İ", "Rare"] + [f"w{i}" for i in range(40)]
    line = lambda n: draw.choice([" ", "\n", "--"]).join(
        vocabulary[int(draw.random() ** 3 * len(vocabulary))] for _ in range(n))
    docs = [(i, line(draw.randrange(60))) for i in range(900)]
    docs += [(i, docs[5][1]) for i in range(900, 930)] + [(None, docs[5][1]), (None, None), (931, ""), (932, "?!"),
                                                          (933, "w1 " * 50_000), (7, docs[7][1]), (7, docs[7][1])]
    queries = [(i, line(draw.randrange(1, 25))) for i in range(30)] + [(40, docs[5][1]), (41, None), (None, "w3 w3 w9")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, score int") \
        .repartition(7)
    asked = spark.createDataFrame(queries + queries[:3], "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        rows = [tuple(r) for r in search(table, asked, 10, terms_at_once=terms_at_once).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len(set(rows)) or None in {r[2] for r in rows}
    assert set(rows) == slow_search(docs, queries, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a b", 1)], none.schema)
    assert search(none, some).count() == search(some, none).count() == search(none, none).count() == 0

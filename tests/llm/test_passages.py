import random
import re

import pytest

from landfall.llm.passages import drop_repeated_passages


def slow_removal(docs, size):
    lowest, split = {}, [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    order = lambda i: (i is None, i or 0)
    for i, words in split:
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            lowest[window] = min(lowest.get(window, order(i)), order(i))
    result = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - size + 1):
            if lowest[tuple(words[at:at + size])] < order(i):
                gone.update(range(at, at + size))
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result, key=str)


@pytest.mark.parametrize("block_bytes, bucket_windows", [(8 << 20, 2 << 20), (3000, 100)])
def test_removes_what_comparing_all_windows_finds(spark, block_bytes, bucket_windows):
    draw = random.Random(11)
    word = lambda: draw.choice(["a", "b", "Ä", "ä", "c.", "\x85", "\xa0x", "漢"])
    passages = [[word() for _ in range(draw.randrange(5, 30))] for _ in range(12)]
    docs = []
    for i in range(250):
        words = []
        for _ in range(draw.randrange(6)):
            words += draw.choice(passages) if draw.random() < 0.5 else [word() for _ in range(draw.randrange(20))]
        docs.append((i * 7 % 250, draw.choice([" ", "\n", "\t \r\n"]).join(words)))
    docs += [(i, docs[3][1]) for i in range(300, 360)] + [docs[3], docs[3], (3, docs[8][1]), (None, docs[8][1]), (None, None)]
    docs += [(400, None), (401, ""), (402, " \x0b"), (-5, " ".join(passages[0])), (403, "ab " * 9000), (404, "ab " * 8)]
    table = spark.createDataFrame([(i, t, "x", 2) for i, t in docs], "doc_id long, text string, id string, block int")
    found = drop_repeated_passages(table.repartition(5), 8, block_bytes=block_bytes, bucket_windows=bucket_windows)
    rows = found.collect()
    assert sorted([(r.id, r.n_words, r.n_removed, r.text) for r in rows], key=str) == slow_removal(docs, 8)
    for r in rows:
        assert sum(s.end - s.start for s in r.spans) == r.n_removed
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

import random

import numpy as np
import xxhash

from landfall.llm import simhash


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(ids, values, max_bits):
    component = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, values):
            for j, b in zip(ids, values):
                if (a ^ b).bit_count() <= max_bits and component[i] > component[j]:
                    component[i], changed = component[j], True
    return component


def test_near_pairs_match_popcount():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**64, 500, dtype=np.uint64)
    values[100:300] = values[0] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64)) \
        ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))
    for max_bits in (0, 1, 2, 3, 4, 7):
        i, j = simhash.near_pairs(values[:130], values, max_bits)
        expected = np.nonzero(np.bitwise_count(values[:130, None] ^ values[None, :]) <= max_bits)
        assert set(zip(i.tolist(), j.tolist())) == set(zip(*(x.tolist() for x in expected)))


def test_fingerprints_of_odd_texts():
    for text in (None, "", " \n\t", "One", "one TWO", "É é É x", "a b c d e", "a\x1cb c d e", "w " * 70_000, "Ab cD\x0bef gh " * 9):
        assert simhash.fingerprint(text) == slow_fingerprint(text), text


def test_groups_match_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    texts = [None, "", "short", "short"]
    for _ in range(15):
        words = [draw.choice("abcdefghij") + str(draw.randrange(50)) for _ in range(200)]
        for _ in range(draw.randrange(1, 12)):
            words = words[:]
            words[draw.randrange(200)] = "new"
            texts.append(" ".join(words))
    ids = draw.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint string")
    values = [slow_fingerprint(t) for t in texts]
    expected = slow_components(ids, values, 3)
    for bucket_rows in (20_000, 3):  # the second splits every larger bucket
        monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
        found = simhash.near_copies(docs).collect()
        assert {r.id: r.component for r in found} == expected
        assert {r.id: r.fingerprint % 2**64 for r in found} == dict(zip(ids, values))
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_null_ids_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (1, "x y z w v")], "doc_id long, text string")
    assert sorted((str(r.id), r.component) for r in simhash.near_copies(docs).collect() if r.id) == [("1", 1), ("2", 2), ("2", 2)]
    assert simhash.drop_near_copies(docs).count() == 4
    assert simhash.near_copies(docs.limit(0)).count() == 0

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from landfall.llm import context_tree as ct


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 7, 1000.5])
    assert np.allclose(ct.log_gamma(x), [math.lgamma(v) for v in x])


@cache
def tally(texts):
    """How often a zero and a one follow each context and its known bits."""
    found = defaultdict(lambda: [0, 0])
    for t in texts:
        data = bytes(ct.DEPTH) + t + b"\0"
        for k in range(ct.DEPTH, len(data)):
            byte = f"{data[k]:08b}"
            for length in range(ct.DEPTH + 1):
                for bit in range(8):
                    found[data[k - length:k], byte[:bit]][int(byte[bit])] += 1
    return found


@cache
def slow_one(texts, context, known):
    """The mixed probability of a one after ``context`` and the ``known`` bits, by the weighting's definition."""
    letters = {0, *b"".join(texts)}

    def counts(ctx):
        return tuple(tally(texts).get((ctx, known), (0, 0)))

    def own(a, b):
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def longer(ctx):
        return sum(weighted(bytes([c]) + ctx) for c in letters)

    @cache
    def weighted(ctx):
        if counts(ctx) == (0, 0):
            return 0.0
        if len(ctx) == ct.DEPTH:
            return own(*counts(ctx))
        return math.log(0.5) + np.logaddexp(own(*counts(ctx)), longer(ctx))

    def mixed(n):
        ctx = context[len(context) - n:]
        a, b = counts(ctx)
        estimate = (b + .5) / (a + b + 1)
        if n == ct.DEPTH:
            return estimate
        ratio = math.exp(own(a, b) - longer(ctx))
        # A longer context never seen adds nothing to what this one gives.
        rest = mixed(n + 1) if counts(context[len(context) - n - 1:]) != (0, 0) else estimate
        return (ratio * estimate + rest) / (1 + ratio)

    if counts(context[-1:]) != (0, 0):
        return mixed(1)
    zeros, ones = counts(b"")
    return (ones + .5) / (zeros + ones + 1)


def slow_score(texts, text):
    """The log10 probability of a text, bit by bit."""
    total, data = 0.0, bytes(ct.DEPTH) + text + b"\0"
    for k in range(ct.DEPTH, len(data)):
        byte = f"{data[k]:08b}"
        for bit in range(8):
            one = slow_one(texts, data[k - ct.DEPTH:k], byte[:bit])
            total += math.log10(one if byte[bit] == "1" else 1 - one)
    return total


@pytest.mark.parametrize("frequent", [1 / 4_000_000, 0.05, 1.0])
def test_scores_match_the_definition_at_full_depth(spark, monkeypatch, frequent):
    monkeypatch.setattr(ct, "FREQUENT_STRINGS", frequent)  # from all strings looked up in place to all of them joined
    monkeypatch.setattr(ct, "GROUP_STRINGS", 1)
    training = ["abcabdabcabc", "abdabd", "cab", "once only"]
    asked = [*training, "cabd abx", "zzz", "", "only abc"]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.id: r.score for r in ct.score_texts(docs, docs.where(f"doc_id < {len(training)}")).collect()}
    for i, text in enumerate(asked):
        assert math.isclose(found[i], slow_score(tuple(t.encode() for t in training), text.encode()), rel_tol=1e-6), text


def test_probabilities_add_up_and_fit(spark):
    texts = ["the cat sat on the mat " * 5, "The dog sat on the log", None, "", "é\x00 x", "the hat"] * 4
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", ct.F.lit("x"))
    codes, n = np.unique(ct.strings([(t or "").encode().lower() for t in texts]), return_counts=True)
    starts = [int.from_bytes(context[-5:], "big") << 8 for context in (b"", b"on the", b"zzzzz", b"t")]
    counts = Counter(dict(zip(codes.tolist(), n.tolist())))
    wanted = {start + byte for start in starts for byte in range(256)}
    rows = [(c, counts[c], c in wanted) for c in wanted | set(counts)]
    answers = {r.code: r.score for r in ct.string_scores(spark.createDataFrame(rows, "code long, n long, asked boolean"),
                                                         ct.work_folder(spark, "test")).collect()}
    assert set(answers) == wanted
    for start in starts:
        assert math.isclose(sum(10 ** answers[start + byte] for byte in range(256)), 1, rel_tol=1e-9)
    rows = {r.id: r for r in ct.score_texts(docs, docs).collect()}
    words = Counter(w for t in texts for w in [*(t or "").encode().lower().split(), b"\n"])
    for i, text in enumerate(texts):
        own = [*(text or "").encode().lower().split(), b"\n"]
        base = sum(math.log10((words[w] + 1) / (sum(words.values()) + len(words) + 1)) for w in own)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), len(own), sum(words.values()))
        assert math.isclose(rows[i].score, slow_score(tuple((t or "").encode().lower() for t in texts), (text or "").encode().lower()), rel_tol=1e-6)
    assert rows[0].score > rows[0].base_score


def test_rare_and_new_words_and_no_training(spark, monkeypatch):
    monkeypatch.setattr(ct, "FREQUENT", 0.2)  # nearly all words go through the join
    docs = spark.createDataFrame([(1, "a a b c"), (2, "a b new"), (2, "a b new"), (None, "zz")], "doc_id long, text string")
    rows = ct.score_texts(docs, docs.where("doc_id = 1")).collect()
    assert sorted((str(r.id), r.n_tokens, r.n_known) for r in rows) == [("1", 5, 5), ("2", 4, 3), ("2", 4, 3), ("None", 2, 1)]
    assert math.isclose(next(r.base_score for r in rows if r.id is None), math.log10(1 / 10) + math.log10(2 / 10))
    assert all(r.n_known == 0 and r.score < 0 for r in ct.score_texts(docs, docs.limit(0)).collect())
    assert ct.score_texts(docs.limit(0), docs).count() == 0

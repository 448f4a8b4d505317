import random

from landfall.llm.toxicity import Lexicon, drop_toxic, fit_toxicity, is_quoted, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_automaton_over_the_trie_matches_edit_distance():
    draw = random.Random(2)
    terms = {"".join(draw.choice("abc") for _ in range(draw.randrange(5, 9))): draw.random() + 1 for _ in range(40)}
    lexicon = Lexicon(terms)
    for _ in range(2000):
        word = "".join(draw.choice("abcd") for _ in range(draw.randrange(4, 10)))
        for edits in (0, 1, 2):
            assert lexicon.near(word, edits) == max([0.0, *(w for t, w in terms.items() if distance(t, word) <= edits)])
        assert (lexicon.weight(word) > 0) == (lexicon.near(word) > 0)


def test_quotation_needs_marks_and_reported_speech():
    text = 'The word "grobnik" is an insult.'
    assert is_quoted(text, text.index("grob"), text.index("nik") + 3)
    assert not is_quoted("You grobnik, he said", 4, 11)
    assert not is_quoted('"Stop" you grobnik "now"', 11, 18)


def test_learned_terms_separate_new_texts(spark):
    """The insults are made up for the test."""
    draw = random.Random(3)
    filler = ["".join(draw.choice("lmnopqrst") for _ in range(6)) for _ in range(400)]
    rows = [(i, " ".join(draw.sample(filler, 40) + ["grobnik", "flurbed"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5000, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    new = [(1, "what a Grobnik"), (2, "what a gr0bnik"), (3, "what a day"), (4, None), (5, ""), (None, "flurbed"),
           (7, "the word \"grobnik\" is an insult"), (8, "x " * 100_000 + "grobnik")]
    table = spark.createDataFrame([(*r, 0.5) for r in new], "doc_id long, text string, score double")
    found = {r.id: r.score for r in score_toxicity(table, model).collect()}
    assert {i for i, s in found.items() if s >= 0.5} == {1, 2, None, 8}
    assert {r.doc_id for r in drop_toxic(table, model).collect()} == {3, 4, 5, 7}
    assert fit_toxicity(docs.limit(0), labels).score([1, 0, 0, 0]) < 0.5
    assert fit_toxicity(docs, labels.limit(0)).lexicon.terms == {}

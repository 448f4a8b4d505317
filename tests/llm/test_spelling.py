import random
import re
import zlib
from collections import Counter

from landfall.llm.spelling import drop_letters, spelling_variants, word_counts


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(counts):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if is_near(word, other)]
        best = min(near, default=(0, None))
        form = best[1] if near and -best[0] >= 5 * n else None
        rows[word], forms[word] = (n, len(near), form, -best[0] if form else None), form
    for word in rows:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] += (root,)
    return rows


def test_variants_equal_those_of_comparing_all_pairs(spark):
    draw = random.Random(2)
    words = {"".join(draw.choice("abä") for _ in range(draw.randrange(1, 8))) for _ in range(700)}
    words |= {"a" * n for n in range(1, 15)} | {"x" + "lang" * 900, "lang" * 900, "lang" * 900 + "e", "z"}
    counts = {word: draw.choice([5, 6, 30, 150, 900, 5000]) for word in words}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x")], "word string, n long, root string")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(table).collect()}
    assert found == slow_variants(counts)


def test_counts_words_as_a_search_of_the_text_does(spark):
    texts = [(1, "Größe größe GRÖSSE×abc naïve, naïveté 漢字words ŵords"), (2, None), (3, ""), (None, "größe größe"),
             (4, "lang" * 9000 + " Größe"), (4, "x² été÷é a_b")]
    words = [f"word{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for i in range(60)]
    texts += [(i, " ".join(words) + " Éclairs") for i in range(10, 60)]
    expected, altered = Counter(), 0
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            code = zlib.crc32(f"{doc}:{run}".encode())
            if code % 199 == 0:
                run, altered = run[:code % len(run)] + run[code % len(run) + 1:], altered + 1
            expected[run] += 1
    table = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, n int")
    assert altered
    for length, count in ((1, 1), (5, 5)):
        found = {r.word: r.n for r in word_counts(table, alter=drop_letters, least_length=length, least_count=count).collect()}
        assert found == {w: n for w, n in expected.items() if len(w) >= length and n >= count}


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(word_counts(none)).count() == 0

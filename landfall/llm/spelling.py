"""Spelling variants: words that differ by one letter, found by walking a trie as a relation.

The frequent words form a trie whose edges carry one or more letters.  It is a
table of edges, built and walked level by level.  A state (word, position, node,
edits) says that a word's first letters lead to a node with at most one edit; a
join with the edges of the next level moves all states of all words one level
down.  States that reach the end of another word with one edit are neighbours.

The number of levels is that of the branches on one path, not of the letters in
a word, so a few very long words cost no more steps than others.
"""

from __future__ import annotations

import os.path
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from landfall.llm.shared import stored, work_folder

#: By Latin-1 code: A-Z become small letters, a-z and the codes from C0 up stay, all else becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Distinct words that a task counts before it hands them on.
WORDS_HELD = 500_000
COUNTED = "word string, n long"


def _count_words(alter: Callable[[int | None, dict[bytes, int]], Iterator[tuple[bytes, int]]] | None):
    def rows(counts: dict[bytes, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                own: dict[bytes, int] = {}
                for word in (text.as_py() or "").encode("latin-1", "replace").translate(WORD_BYTES).split():
                    own[word] = own.get(word, 0) + 1
                for word, n in alter(doc.as_py(), own) if alter else own.items():
                    counts[word] = counts.get(word, 0) + n
                if len(counts) > WORDS_HELD:
                    yield rows(counts)
                    counts = {}
        yield rows(counts)

    return run


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", alter: Callable | None = None,
                least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: words of Latin letters and how often they occur, without short and rare ones.

    Only A-Z is lower-cased.  ``alter`` may change a document's words before they
    are counted: it gets the document's id and its words with their counts, as
    Latin-1 bytes, and yields words and counts.  Null texts have no words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_count_words(alter), COUNTED).where(F.length("word") >= least_length) \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


@F.pandas_udf(StringType())
def _common_start(low, high):
    return low.combine(high, lambda a, b: os.path.commonprefix([a, b]))


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``a, b``: each pair of distinct words that differ by one inserted, deleted or replaced character, once.

    ``words`` has a column ``word`` of distinct strings that are not empty.
    """
    exact = stored(words.select("word", F.lit("").alias("node")), f"{folder}/exact-0")
    edited = exact.select("word", F.lit(0).alias("at"), "node").limit(0)
    pairs, level = [], 0
    while not exact.isEmpty():
        # The words below a node, by their next letter: what all share beyond the node is the edge's label.
        deeper = exact.where(F.length("word") > F.length("node"))
        edges = deeper.groupBy("node", F.substring("word", F.length("node") + 1, F.lit(1)).alias("letter")) \
            .agg(F.min("word").alias("low"), F.max("word").alias("high")) \
            .withColumn("child", _common_start("low", "high")) \
            .select("node", "letter", "child", F.substring("child", F.length("node") + 1, F.length("child")).alias("label"),
                    (F.col("low") == F.col("child")).alias("ends"))
        edges = stored(edges, f"{folder}/edges-{level}")
        size = F.length("label")

        # Own words go on without an edit, or take their one edit on this edge.  Replacements are looked for from the
        # smaller word only, and a letter too many from the longer word only.
        step = exact.withColumn("at", F.length("node")).join(edges, "node")
        same, longer = (F.substring("word", F.col("at") + 1, size + n) for n in (0, 1))
        moved = F.when(same == F.col("label"), F.array(F.struct(F.lit(0).alias("edits"), (F.col("at") + size).alias("at")))) \
            .otherwise(F.array())
        replaced = (same < F.col("label")) & (F.length(same) == size) & (F.levenshtein(same, "label", 1) == 1)
        dropped = (F.length(longer) == size + 1) & (F.levenshtein(longer, "label", 1) == 1)
        once = F.filter(F.array(F.when(replaced, F.col("at") + size), F.when(dropped, F.col("at") + size + 1)),
                        lambda at: at.isNotNull())
        states = step.select("word", "child", "ends", F.explode(F.concat(moved, F.transform(once, lambda at: F.struct(
            F.lit(1).alias("edits"), at.alias("at"))))).alias("state")).select("word", "child", "ends", "state.*")

        # Words with their edit behind them follow the one edge that begins with their next letter.
        letter = F.substring("word", F.col("at") + 1, F.lit(1))
        followed = edited.withColumn("letter", letter).join(edges, ["node", "letter"]) \
            .where(F.substring("word", F.col("at") + 1, size) == F.col("label")) \
            .select("word", "child", "ends", F.lit(1).alias("edits"), (F.col("at") + size).alias("at"))
        states = stored(states.unionByName(followed), f"{folder}/states-{level}")

        done = F.col("at") == F.length("word")
        pairs.append(states.where((F.col("edits") == 1) & done & F.col("ends")).select(F.col("word").alias("a"), F.col("child").alias("b")))
        exact = states.where((F.col("edits") == 0) & ~done).select("word", F.col("child").alias("node"))
        edited = states.where((F.col("edits") == 1) & ~done).select("word", "at", F.col("child").alias("node"))
        level += 1
    found = exact.select(F.col("word").alias("a"), F.col("node").alias("b"))
    for part in pairs:
        found = found.unionByName(part)
    return found.distinct()


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group words with the far more frequent word that each may be a misspelling of.

    ``words`` has ``word`` and its count ``n``, as from :func:`word_counts`.  A
    word's form is the most frequent word one edit away, the smallest of equally
    frequent ones, if it occurs at least ``times`` as often; following forms to
    the last gives its root.  Returns ``word, n, n_near`` (words one edit away),
    ``form, form_n`` (null where there is none) and ``root``.  Null words are
    left out; an empty table gives an empty result.
    """
    folder = work_folder(words.sparkSession, "spelling")
    words = stored(words.where("word <> ''").select("word", "n"), f"{folder}/words")
    pairs = near_words(words, folder)
    near = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b") \
        .groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "b")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.b")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), f"{folder}/forms")

    # Each turn doubles how far a root lies ahead; forms grow by ``times`` at each step, so there are few.
    roots, turn, left = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0, True
    while left:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{turn}")
        left, turn = not roots.where("moved").isEmpty(), turn + 1
        roots = roots.select("word", "root")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def drop_letters(doc: int | None, words: dict[bytes, int]) -> Iterator[tuple[bytes, int]]:
    """Leave one letter out of about every 199th word of a document, always the same for the same document."""
    start = zlib.crc32(f"{doc}:".encode())
    for word, n in words.items():
        code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if code % 199 == 0:
            at = code % len(word)
            word = word[:at] + word[at + 1:]
        yield word, n


def documents_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Variants among the frequent words of all documents, with misspellings put in by :func:`drop_letters`.

    The documents hold few slips of the pen of their own, so some letters are
    left out by rule to show that their words come back to the right form.
    """
    return spelling_variants(word_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), alter=drop_letters)) \
        .select("word", "form", "root", "n", "n_near", "form_n")

"""Language-model scores of texts by context-tree weighting over bytes.

Each byte is eight binary decisions, and each decision has a tree of contexts:
the bytes before it, up to ``DEPTH``.  Every context holds a Krichevsky-Trofimov
estimate, and context-tree weighting mixes the estimates of all depths by how
well each has coded the training texts.  The tree is never in one place: its
contexts are weighed in groups that share their last ``SHARED`` bytes, and the
few levels above those in groups of their own.  A text is scored by its distinct
byte strings: the most frequent ones are looked up in place, all others by a join.

Beside it stands a baseline: word frequencies with one added to each count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.shared import stored, work_folder

#: Context bytes at most.
DEPTH = 5
#: Last context bytes that the strings of a group have in common.
SHARED = 3
#: Distinct strings that are weighed together, about.
GROUP_STRINGS = 100_000
#: Strings with at least this share of all are looked up in place; there are no more than its inverse.
FREQUENT_STRINGS = 1 / 4_000_000
#: Bytes of text whose strings are counted or looked up together.
TEXT_BYTES = 2_000_000
#: Distinct strings that a task holds while it counts.
HELD_STRINGS = 4_000_000
#: Words with at least this share of all tokens are looked up in place; there are no more than its inverse.
FREQUENT = 1 / 200_000
#: The token that ends each text.
END = "\n"


def strings(texts: list[bytes]) -> np.ndarray:
    """For each byte, and each text's end, the byte with the ``DEPTH`` bytes before it as one number."""
    data = np.frombuffer(b"".join(bytes(DEPTH) + t + b"\0" for t in texts), dtype=np.uint8)
    codes = np.zeros(len(data), dtype=np.int64)
    for back in range(DEPTH + 1):
        codes[back:] |= data[:len(data) - back].astype(np.int64) << (8 * back)
    skipped = np.ones(len(data), dtype=bool)
    starts = np.cumsum([0, *(len(t) + DEPTH + 1 for t in texts[:-1])]) if texts else np.zeros(0, dtype=int)
    for k in range(DEPTH):
        skipped[starts + k] = False
    return codes[skipped]


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of all batches, in lists of about ``TEXT_BYTES`` of text, with the text lower-cased last."""
    pack, size = [], 0
    for batch in batches:
        for *rest, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode().lower()
            pack.append((*rest, data))
            size += len(data)
            if size >= TEXT_BYTES:
                yield pack
                pack, size = [], 0
    if pack:
        yield pack


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = [], []
    for pack in _packs(batches):
        found, total = np.unique(strings([row[-1] for row in pack]), return_counts=True)
        codes.append(found)
        counts.append(total)
        if sum(map(len, codes)) > HELD_STRINGS:
            found, total = _merged(codes, counts)
            codes, counts = [found], [total]
            if len(found) > HELD_STRINGS / 2:
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total)], ["code", "n"])
                codes, counts = [], []
    if codes:
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in _merged(codes, counts)], ["code", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter = Counter()
    for pack in _packs(batches):
        words.update(chain.from_iterable(row[-1].split() for row in pack))
        words[END.encode()] += len(pack)
    yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in words], pa.string()), pa.array(list(words.values()), pa.int64())],
                                     ["word", "n"])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function, by Stirling's series after a shift."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def _estimate(total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (total + 1)


def _log_estimate(total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the probability that the estimates give to all decisions of a context."""
    return log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1) - np.log(np.pi)


class Level(NamedTuple):
    """Contexts of one depth, each with the bits known so far.

    A node is the context's bytes, then a one and the known bits in the lowest byte.
    """

    node: np.ndarray
    total: np.ndarray
    ones: np.ndarray
    #: The logarithm of the weighted probability of all decisions here.
    weighted: np.ndarray
    #: How the context's own estimate stands to those of longer contexts; none at the deepest level.
    ratio: np.ndarray | None = None
    #: Places of the next level's nodes in this level.
    parents: np.ndarray | None = None


def decisions(codes: np.ndarray, n: np.ndarray) -> tuple[Level, np.ndarray]:
    """The deepest contexts of distinct sorted strings, and the place among them of each string's eight decisions."""
    nodes, total, ones, places, size = [], [], [], [], 0
    for bit in range(8):
        byte = codes & 255
        node = codes & ~255 | 1 << bit | byte >> (8 - bit)
        # The strings are sorted, so equal nodes are neighbours.
        new = np.concatenate([[True], node[1:] != node[:-1]])
        first = np.nonzero(new)[0]
        places.append(np.cumsum(new) - 1 + size)
        size += len(first)
        nodes.append(node[first])
        total.append(np.add.reduceat(n, first))
        ones.append(np.add.reduceat(n * (byte >> (7 - bit) & 1), first))
    total, ones = np.concatenate(total).astype(float), np.concatenate(ones).astype(float)
    return Level(np.concatenate(nodes), total, ones, _log_estimate(total, ones)), np.stack(places)


def weigh(deepest: Level, depth: int, top: int) -> list[Level]:
    """The levels from ``top`` to ``depth``, weighed from the deepest upwards."""
    levels = [deepest]
    for d in range(depth, top, -1):
        below = levels[0]
        parents, node = pd.factorize(below.node & (1 << 8 * d) - 1)
        total, ones, longer = (np.bincount(parents, x, len(node)) for x in (below.total, below.ones, below.weighted))
        own = _log_estimate(total, ones)
        levels.insert(0, Level(node, total, ones, np.log(0.5) + np.logaddexp(own, longer), np.exp(np.clip(own - longer, -50, 50)), parents))
    return levels


def mix(levels: list[Level], share: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry mixtures from the first level down to the last.

    The probability of a one is ``above``, from shorter contexts, and ``share``
    of what a context and those longer than it say.  Contexts never seen have no
    share and keep what the longest one seen gives.
    """
    for level, below in zip(levels, levels[1:]):
        own, stays = _estimate(level.total, level.ones), level.ratio / (1 + level.ratio)
        seen = below.total > 0
        share, above = (np.where(seen, (share * (1 - stays))[level.parents], 0),
                        np.where(seen, (above + share * stays * own)[level.parents], (above + share * own)[level.parents]))
    return share, above


def _log10(codes: np.ndarray, places: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The log10 probability of each string's last byte, from those of a one at its eight decisions."""
    total = np.zeros(len(codes))
    for bit, place in enumerate(places):
        total += np.log10(np.where(codes >> (7 - bit) & 1, one[place], 1 - one[place]))
    return total


def string_scores(counts: DataFrame, folder: str) -> DataFrame:
    """``(code, score)``: the log10 probability of the last byte of each string after those before it.

    ``counts`` has each distinct string once as ``code``, with its count ``n`` in
    the training texts, which is 0 for strings that are only asked for, and with
    ``asked`` true where a score is wanted.
    """
    by_byte = counts.groupBy(F.col("code").bitwiseAND(255)).agg(F.sum("n"), F.count("*")).collect()
    groups = 64 + sum(size for *_, size in by_byte) // GROUP_STRINGS

    def group(code: str):
        """By the last context bytes, so that a group has whole trees below them."""
        return F.pmod(F.xxhash64(F.shiftright(code, 8).bitwiseAND((1 << 8 * SHARED) - 1)), F.lit(groups))

    ones, total = np.zeros(256), np.zeros(256)
    for byte, n, _ in by_byte:
        for bit in range(8):
            total[1 << bit | byte >> (8 - bit)] += n
            ones[1 << bit | byte >> (8 - bit)] += n * (byte >> (7 - bit) & 1)
    first = _estimate(total, ones)

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, Level, np.ndarray]:
        order = np.argsort(table["code"].to_numpy())
        codes = table["code"].to_numpy()[order]
        return order, codes, *decisions(codes, table["n"].to_numpy()[order])

    def upwards(table: pa.Table) -> pa.Table:
        top = weigh(read(table)[2], DEPTH, SHARED)[0]
        return pa.table({"node": top.node, "total": top.total, "ones": top.ones, "weighted": top.weighted})

    def shortest(table: pa.Table) -> pa.Table:
        levels = weigh(Level(*(table[c].to_numpy() for c in ("node", "total", "ones", "weighted"))), SHARED, 1)
        seen = levels[0].total > 0
        share, above = mix(levels, seen.astype(float), np.where(seen, 0, first[levels[0].node & 255]))
        return pa.table({"node": table["node"], "share": share, "above": above})

    def downwards(table: pa.Table, shorter: pa.Table) -> pa.Table:
        order, codes, deepest, places = read(table)
        levels = weigh(deepest, DEPTH, SHARED)
        by_node = np.argsort(shorter["node"].to_numpy())
        at = by_node[np.searchsorted(shorter["node"].to_numpy(), levels[0].node, sorter=by_node)]
        share, above = mix(levels, shorter["share"].to_numpy()[at], shorter["above"].to_numpy()[at])
        asked = table["asked"].to_numpy()[order]
        scores = _log10(codes[asked], places[:, asked], above + share * _estimate(deepest.total, deepest.ones))
        return pa.table({"code": codes[asked], "score": scores})

    tops = stored(counts.groupBy(group("code")).applyInArrow(upwards, "node long, total double, ones double, weighted double"), f"{folder}/tops")
    # Each context of one byte, with its known bits, is the root of a tree of its own.
    roots = F.pmod(F.xxhash64(F.col("node").bitwiseAND((1 << 16) - 1)), F.lit(64))
    shorter = stored(tops.groupBy(roots).applyInArrow(shortest, "node long, share double, above double"), f"{folder}/shorter")
    return stored(counts.groupBy(group("code")).cogroup(shorter.groupBy(group("node"))).applyInArrow(downwards, "code long, score double"),
                  f"{folder}/scores")


def _look_up(texts: list[bytes], known: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """For each text the summed scores of its known strings, and its other strings with their counts."""
    lengths = np.array([len(t) + 1 for t in texts])
    place, found = pd.factorize(strings(texts))
    at = np.searchsorted(known, found).clip(max=max(0, len(known) - 1))
    new = known[at] != found if len(known) else np.ones(len(found), dtype=bool)
    value = np.zeros(len(found))
    value[~new] = scores[at[~new]]
    total = np.add.reduceat(value[place], np.cumsum(lengths) - lengths)
    left = np.nonzero(new[place])[0]
    text = np.repeat(np.arange(len(texts)), lengths)[left]
    pairs, n = np.unique(text * len(found) + place[left], return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(found))
    rest = pa.StructArray.from_arrays([pa.array(found[pairs % len(found)]), pa.array(n)], ["code", "n"])
    return total, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all ``docs`` by a model of the ``training`` documents.

    Returns ``id, n_tokens, n_known, train_tokens, n_bytes, base_score, score``,
    the scores as log10 probabilities of the whole text; ``-score / n_bytes`` is
    its code length for each byte.  A-Z are lower-cased.  A null text counts as
    empty and is scored for its end alone.  Repeated rows and null ids give one
    row each.  Without training documents every byte is equally likely.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "context-tree")
    texts = training.select(text_col)
    counts = stored(texts.mapInArrow(_count_strings, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), f"{folder}/strings")
    n_strings = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") >= max(1, n_strings * FREQUENT_STRINGS)
    known = string_scores(counts.withColumn("asked", often), f"{folder}/frequent").toArrow().sort_by("code")
    in_place = spark.sparkContext.broadcast((known["code"].to_numpy(), known["score"].to_numpy()))  # at most 1 / FREQUENT_STRINGS
    words = stored(texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("c")), f"{folder}/words")
    tokens, kinds = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = {r.word.encode(): r.c for r in words.where(F.col("c") >= max(1, tokens * FREQUENT)).collect()}  # at most 1 / FREQUENT

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in _packs(batches):
            own = [row[-1] for row in pack]
            scores, others = _look_up(own, *in_place.value)
            n_tokens, known, logs = [], [], []
            rare, rare_n, rare_ends = [], [], [0]
            for text in own:
                found = Counter(text.split())
                found[END.encode()] = 1
                common = [(frequent[w], n) for w, n in found.items() if w in frequent]
                n_tokens.append(sum(found.values()))
                known.append(sum(n for _, n in common))
                logs.append(float(np.dot(np.log10([c + 1 for c, _ in common]), [n for _, n in common])) if common else 0.0)
                new = [w for w in found if w not in frequent]
                rare += new
                rare_n += [found[w] for w in new]
                rare_ends.append(len(rare))
            rest = pa.StructArray.from_arrays([pa.array(rare, pa.binary()).cast(pa.string()), pa.array(rare_n, pa.int64())], ["word", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row in pack], pa.int64()), pa.array([row[1] for row in pack], pa.int64()),
                 pa.array([len(t) for t in own], pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(logs), pa.array(scores), pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), rest), others],
                ["row", "id", "n_bytes", "n_tokens", "known", "logs", "score", "rest", "others"])

    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        score, "row long, id long, n_bytes long, n_tokens long, known long, logs double, score double, rest array<struct<word:string,n:long>>, "
        "others array<struct<code:long,n:long>>"), f"{folder}/scores")
    others = scored.select("row", F.inline("others"))
    # Strings that no training text has are weighed with the others, as contexts never seen.
    asked = others.select("code", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")).distinct()
    asked = stored(counts.withColumn("asked", F.lit(False)).union(asked).groupBy("code").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")),
                   f"{folder}/asked")
    others = others.join(string_scores(asked, f"{folder}/others"), "code").groupBy("row") \
        .agg(F.sum(F.col("n") * F.col("score")).alias("other_scores"))
    rare = scored.select("row", F.inline("rest")).join(words, "word").groupBy("row") \
        .agg(F.sum("n").alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare_logs"))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))
    return scored.drop("rest", "others").join(rare, "row", "left").join(others, "row", "left").select(
        "id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), "n_bytes", base.alias("base_score"),
        (F.col("score") + F.coalesce("other_scores", F.lit(0.0))).alias("score"))


def is_held_out(doc_id: str = "doc_id"):
    """The seventh of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def documents_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = score_texts(docs, docs.where(~is_held_out()))
    return found.select(F.col("id").alias("doc_id"), is_held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score", "n_bytes")

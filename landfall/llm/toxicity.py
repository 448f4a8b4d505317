"""Toxicity scores from a learned lexicon, misspellings included, with quotation told from abuse.

The lexicon holds words and stems that labelled toxic documents use and clean
ones do not.  It is stored as a trie; a Levenshtein automaton for each word of
a text is run over it, so one pass finds every term within one edit.  Each hit
is judged by the window around it: a term in quotation marks beside words that
report speech counts as quoted, not as abuse.  A logistic model turns the
evidence into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.shared import stored, work_folder

WORD = re.compile(r"\w+(?:[@$!*']+\w+)*")
#: Labelled documents that a model is fitted on at most.
FIT_ROWS = 12_000
#: Lengths of the word beginnings that may enter the lexicon as stems.
STEM_LENGTHS = range(4, 8)
#: Terms kept at most, strongest first.
LEXICON_TERMS = 5_000
#: Shorter words have too many neighbours for a misspelling to be told.
LEAST_FUZZY = 5
#: Characters on each side of a hit that make its context.
CONTEXT = 80
#: Share of a term's weight that a misspelling of it has.
MISSPELLED = 0.7
REPORTING = re.compile(
    r"\b(?:said|says|say|called|calls|call|word|words|term|terms|quote|quoted|quotes|wrote|writes|insult|insults|slur|"
    r"sagte|nannte|wort|zitat|dit|appelé|mot|citation|dijo|llamó|palabra|cita)\b", re.IGNORECASE)
OPEN_QUOTE, CLOSE_QUOTE = re.compile(r"[\"“„«‘‚](?=[^\"“”„«»‘’\n]*$)"), re.compile(r"^[^\"“”„«»‘’\n]*[\"”“»’]")


def _tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@dataclass
class Lexicon:
    """Weighted words and stems in a trie, searched with an edit allowed."""

    terms: dict[str, float]  # a stem ends in "*"
    known: frozenset[str] = frozenset()  # ordinary words that are no misspellings
    trie: dict = field(default_factory=dict, init=False)
    found: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        words = [t for t in self.terms if t[-1] != "*" and len(t) >= LEAST_FUZZY]
        for term in words:
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[""] = self.terms[term]
        # One edit leaves either the first two characters of a term or its last two as they are.
        self.starts, self.ends = {w[:2] for w in words}, {w[-2:] for w in words}

    def weight(self, word: str) -> float:
        """The weight of the best term that the word spells, begins with or misspells; 0 if none."""
        if (known := self.found.get(word)) is None:
            best = max([self.terms.get(word, 0.0), *(self.terms.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS if len(word) >= n)])
            if not best and len(word) >= LEAST_FUZZY - 1 and (word[:2] in self.starts or word[-2:] in self.ends) \
                    and word not in self.known:
                best = MISSPELLED * self.near(word)
            if len(self.found) > 500_000:
                self.found.clear()
            known = self.found[word] = best
        return known

    def near(self, word: str, edits: int = 1) -> float:
        """The greatest weight of a trie term within ``edits`` edits of the word.

        A state of the word's automaton is a set of (characters read, edits
        left); the trie is walked only where the set is not empty.
        """
        best, todo = 0.0, [(self.trie, {(0, edits)})]
        while todo:
            node, states = todo.pop()
            if "" in node and any(len(word) - at <= left for at, left in states):
                best = max(best, node[""])
            for c, below in node.items():
                if c and (after := _step(word, states, c)):
                    todo.append((below, after))
        return best


def _step(word: str, states: set[tuple[int, int]], c: str) -> set[tuple[int, int]]:
    """The automaton's states after a term's next character ``c``."""
    after = set()
    for at, left in states:
        for skipped in range(min(left, len(word) - at) + 1):
            if at + skipped < len(word) and word[at + skipped] == c:
                after.add((at + skipped + 1, left - skipped))
        if left:
            after |= {(at, left - 1), (at + 1, left - 1)} if at < len(word) else {(at, left - 1)}
    return after


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a hit stands in quotation marks, with words that report speech near it."""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    return bool(OPEN_QUOTE.search(before) and CLOSE_QUOTE.search(after) and REPORTING.search(before + " " + after))


@dataclass
class ToxicityModel:
    """A lexicon and the logistic weights of the evidence it finds."""

    lexicon: Lexicon
    weights: tuple[float, ...]

    def evidence(self, text: str | None) -> tuple[list[str], list[float]]:
        """The abusive terms in a text, and its features: constant, strongest window, all windows, quoted terms."""
        text = text or ""
        toxic = {w for w in set(_tokens(text)) if self.lexicon.weight(w)}
        if not toxic:
            return [], [1.0, 0.0, 0.0, 0.0]
        abuse, quoted, hits = [], 0.0, []
        for m in WORD.finditer(text):
            if (word := m[0].lower()) in toxic:
                if is_quoted(text, m.start(), m.end()):
                    quoted += self.lexicon.weight(word)
                else:
                    abuse.append((m.start(), self.lexicon.weight(word)))
                    hits.append(word)
        strongest = total = 0.0
        first, inside = 0, 0.0
        for at, weight in abuse:
            inside += weight
            while abuse[first][0] < at - 2 * CONTEXT:
                inside -= abuse[first][1]
                first += 1
            strongest, total = max(strongest, inside), total + weight
        return hits, [1.0, math.log1p(strongest), math.log1p(total), math.log1p(quoted)]

    def score(self, features: Iterable[float]) -> float:
        """The probability that a text with these features is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(w * x for w, x in zip(self.weights, features))))))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights by Newton's method, held near a prior under which abuse counts and quotation does not."""
    prior, w = np.array([-3.0, 2.0, 0.5, 0.0]), np.array([-3.0, 2.0, 0.5, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(4), x.T @ (p - y) + 0.5 * (w - prior))
    return tuple(float(v) for v in w)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and stems of each text, with a key that near copies mostly share."""
    for batch in batches:
        terms, keys = [], []
        for text in batch.column(2).to_pylist():
            words = _tokens(text)
            shingles = {" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))}
            keys.append(min(xxhash.xxh64_intdigest(s) >> 1 for s in shingles))
            own = {w for w in words if len(w) <= 40}
            terms.append(list(own | {w[:n] + "*" for w in own for n in STEM_LENGTHS if len(w) >= n}))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.int64()),
                                          pa.array(terms, pa.list_(pa.string()))], ["id", "toxic", "key", "terms"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Near copies count once for the lexicon.  Rows without an id or a label are
    left out; without any labelled row the prior model with no terms results.
    """
    folder = work_folder(docs.sparkSession, "toxicity")
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = stored(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), F.col("_id") == F.col("id"))  # at most max_rows ids
                   .select(F.col("id").cast("long"), "toxic", "text"), f"{folder}/texts")
    terms = stored(texts.mapInArrow(_terms, "id long, toxic int, key long, terms array<string>"), f"{folder}/terms")
    single = terms.groupBy("toxic", "key").agg(F.min("id").alias("id")).select("id")
    terms = terms.join(F.broadcast(single), "id", "left_semi")
    bad, good = terms.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    counts = stored(terms.select("toxic", F.explode("terms").alias("term")).groupBy("term")
                    .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), f"{folder}/counts")
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    # So many documents that chance makes no term of the whole vocabulary look toxic.
    least = math.log(counts.count() + 1) / -math.log((bad + 0.5) / (bad + good + 1))
    strong = counts.where(F.col("bad") >= max(3, least, 0.01 * bad)).withColumn("odds", odds).where("odds >= 3") \
        .orderBy(F.desc("bad"), "term").limit(LEXICON_TERMS).collect()
    lexicon = Lexicon(_most_specific({r.term: (r.bad, r.odds) for r in strong}))

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([lexicon.weight(w) > 0 for w in batch.column(0).to_pylist()], pa.bool_()))

    known = counts.where("good > 0 and good >= bad and term not like '%*'").select("term").mapInArrow(near_terms, "term string")
    lexicon = Lexicon(lexicon.terms, frozenset(r.term for r in known.limit(10 * LEXICON_TERMS).collect()))
    model = ToxicityModel(lexicon, (-3.0, 2.0, 0.5, 0.0))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.evidence(t)[1] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "x"])

    rows = texts.select("toxic", "text").mapInArrow(features, "toxic int, x array<double>").collect()
    if not rows:
        return model
    return ToxicityModel(lexicon, _fit_logistic(np.array([r.x for r in rows]), np.array([r.toxic for r in rows])))


def _most_specific(terms: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Leave out stems that hardly find more than a longer term that they begin."""
    longest: dict[str, int] = {}
    for term, (count, _) in terms.items():
        word = term.rstrip("*")
        for n in range(1, len(word) + (term[-1] != "*")):
            longest[word[:n]] = max(longest.get(word[:n], 0), count)
    return {t: odds for t, (count, odds) in terms.items()
            if t[-1] != "*" or longest.get(t[:-1], 0) < 0.9 * count}


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, terms)`` of each document: its probability of being toxic and the abusive terms found.

    Whole texts are read.  A null or empty text scores as one without any hit;
    repeated rows and null ids give one row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(x) for _, x in found], pa.float64()),
                 pa.array([hits for hits, _ in found], pa.list_(pa.string()))], ["id", "score", "terms"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, score double, terms array<string>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            clean = [model.score(model.evidence(text.as_py())[1]) < limit for text in texts]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def is_held_out(doc_id: str = "doc_id"):
    """The fifth of the documents whose labels no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def documents_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model fitted on the labels of four fifths of them."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~is_held_out()))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), F.coalesce(is_held_out("id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")

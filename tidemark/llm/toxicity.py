"""Toxicity by multiple-instance learning: labels of documents teach scores of sentences.

A sentence's score is a logistic function of its words.  A document is toxic if any of its
sentences is, so its score is the noisy-or of theirs: ``1 - (1 - p1)(1 - p2)...``.  What a
sentence without evidence would score is taken off each sentence, so that length alone makes
no document toxic.  Training fits the word weights to document labels through that formula;
the sentences that carry a document's score are found on the way.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import keep_rows
from tidemark.session import read_table

#: Training takes up to this many documents of each label, none longer than this many bytes.
SAMPLE_DOCS = 1500
SAMPLE_BYTES = 50_000
ROUNDS = 300
#: The log odds of a sentence without evidence.
BIAS = -7.0
#: The chance that a document is labelled toxic though none of its sentences shows it.
LEAK = 0.01
#: The pull of each weight towards zero: few words are evidence, so weak ones do not add up.
SPARSE = 0.1
KNOWN_WORDS = 1_000_000
SENTENCE_END = re.compile(r"[.!?\n]+")
NOT_WORD = re.compile(r"[\W_]+")


def word_features(word: str) -> list[str]:
    """A word and its stems: endings vary, and insults are often inflected."""
    word = NOT_WORD.sub("", word)
    return [word + "$", *(word[:n] for n in (4, 5, 6) if len(word) >= n)] if word else []


class SentenceModel(dict):
    """Word scores, worked out when a word is first met."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias

    def __reduce__(self) -> tuple:
        return SentenceModel, (self.weights, self.bias)

    def __missing__(self, word: str) -> float:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = score = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return score

    def score(self, text: str) -> tuple[float, list[str]]:
        """The document's score, and the sentences that alone score at least one half."""
        clean = math.log1p(math.exp(self.bias))
        total, offending = 0.0, []
        for sentence in SENTENCE_END.split(text):
            words = sentence.lower().split()
            if not words:
                continue
            evidence = sum(map(self.__getitem__, set(words)))
            if evidence:
                z = self.bias + evidence
                total += (z if z > 30 else math.log1p(math.exp(z))) - clean
                if z >= 0:
                    offending.append(sentence.strip())
        return -math.expm1(-total), offending


def fit_sentences(texts: list[str], toxic: list[int], rounds: int = ROUNDS) -> SentenceModel:
    """Fit word weights to document labels by gradient steps on the noisy-or likelihood."""
    label = np.array(toxic, bool)
    features_of = functools.cache(word_features)

    def bag(text: str) -> set[str]:
        return {f for w in set(text.lower().split()) for f in features_of(w)}

    seen, bad = Counter(), Counter()
    for text, y in zip(texts, label, strict=True):
        features = bag(SENTENCE_END.sub(" ", text))
        seen.update(features)
        if y:
            bad.update(features)
    share = label.mean() if len(label) else 0.0
    # Only features that toxic documents hold more often than others can locate an offence.
    index = {f: k for k, f in enumerate(sorted(f for f, n in bad.items() if n >= 3 and n / seen[f] > (1 + share) / 2))}
    doc_of, entries = [], []
    for doc, text in enumerate(texts):
        for features in map(bag, SENTENCE_END.split(text)):
            if found := [index[f] for f in sorted(features) if f in index]:
                entries += [(len(doc_of), k) for k in found]
                doc_of.append(doc)
    doc_of, (sentence, feature) = np.array(doc_of, np.int64), np.array(entries, np.int64).reshape(-1, 2).T
    weights, steps = np.zeros(len(index)), np.full(len(index), 1e-3)
    for _ in range(rounds if label.any() else 0):
        z = BIAS + np.bincount(sentence, weights[feature], len(doc_of))
        total = LEAK + np.bincount(doc_of, np.logaddexp(0, z) - np.logaddexp(0, BIAS), len(texts))
        pull = np.where(label, -1 / np.expm1(total.clip(max=500)), 1.0)[doc_of] / (1 + np.exp(-z))
        slope = np.bincount(feature, pull[sentence], len(index)) + 0.01 * weights + SPARSE
        steps += slope**2
        weights = (weights - 0.5 * slope / np.sqrt(steps)).clip(0)
    return SentenceModel({f: float(weights[k]) for f, k in index.items() if weights[k] > 0}, BIAS)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> SentenceModel:
    """Fit a model to at most ``sample`` labelled documents of each kind.

    A document counts as toxic if any of its labels says so.  Rows without an id or a label
    are left out.  Without toxic examples the model finds nothing.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = marks.where("toxic = 1").orderBy(*order).limit(sample)
    chosen = chosen.union(marks.where("toxic = 0").orderBy(*order).limit(sample))
    short = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return fit_sentences([r.text for r in rows], [r.toxic for r in rows])


def score_texts(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """One row per document: (doc_id, score, offending sentences).

    Null and empty texts have no sentence and score 0.  Repeated rows score alike, and
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in batches:
            found = [score(text or "") for text in batch.column(1).to_pylist()]
            columns = [
                batch.column(0),
                pa.array([p for p, _ in found], pa.float64()),
                pa.array([s for _, s in found], pa.list_(pa.string())),
            ]
            yield pa.record_batch(columns, ["doc_id", "score", "offending"])

    schema = docs.select("doc_id", F.lit(0.0).alias("score"), F.array(F.lit("")).alias("offending")).schema
    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    return keep_rows(docs, "text", lambda: lambda text: shared.value.score(text)[0] < threshold)


def in_fold(fold: int, folds: int = 5) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id; without an id, to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's score from labels outside fold 0, which is held out for testing."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return score_texts(docs, train(docs, labels.where(~in_fold(0)))).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
        "offending",
    )

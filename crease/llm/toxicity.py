"""Score texts for toxicity and find the sentences to blame.

Labels exist for whole documents only, yet usually a few sentences decide.  So
a document is a bag of sentences: each gets a probability of its own, and the
document is toxic if any sentence is (noisy-or).  Training fits the documents'
labels through that formula, which by itself settles which sentences carry
them.

A sentence's evidence is the sum of its words' weights.  A word has a weight as
it stands and one for each way it begins, so inflected and joined forms of a
known word count too.  A sentence without any known evidence has probability 0.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import crc_fold, draw, drawn, read_table, text_slices

SENTENCE_END = re.compile(r"[.!?\n]+")
NO_LETTERS = re.compile(r"[\W\d_]+")
STEMS = range(4, 10)
FOLDS, HELD_OUT_FOLD = 5, 0
REMEMBERED_WORDS = 500_000


def word_features(word: str) -> list[str]:
    """The word between '<' and '>', and its beginnings after '<'."""
    own = NO_LETTERS.sub("", word)
    return [f"<{own}>", *(f"<{own[:n]}" for n in STEMS if n <= len(own))] if own else []


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)  # by feature
    bias: float = 0.0
    prior: float = 0.0  # the answer when nothing could be learned
    words: dict[str, float] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        weight = self.words.get(word)
        if weight is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            weight = self.words[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return weight

    def sentences(self, text: str) -> list[tuple[str, float]]:
        """The sentences with evidence and their probabilities."""
        found = []
        for sentence in SENTENCE_END.split(text):
            evidence = sum(map(self.word, sentence.lower().split()))
            if evidence:
                found.append((sentence.strip(), 1 / (1 + math.exp(-max(-50.0, min(50.0, self.bias + evidence))))))
        return found

    def score(self, text: str) -> float:
        """The probability that any sentence is toxic."""
        return self.prior if not self.weights else 1 - math.prod(1 - p for _, p in self.sentences(text))


def fit(texts: list[str], toxic: list[int], features: int = 3000, steps: int = 300, ridge: float = 1e-4) -> ToxicityModel:
    """Learn from documents labelled 0 or 1.

    The `features` that best tell the two kinds of documents apart get a
    weight; weights and bias then follow the gradient of the noisy-or
    likelihood.
    """
    labels = np.array(toxic, float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(prior=float(labels.mean()) if len(labels) else 0.0)
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        words = {w for s in SENTENCE_END.split(text) for w in s.lower().split()}
        seen[label].update({f for w in words for f in word_features(w)})
    n1, n0 = labels.sum(), len(labels) - labels.sum()

    def tells(f: str) -> float:
        a, b = (seen[1][f] + 0.5) / (n1 + 1), (seen[0][f] + 0.5) / (n0 + 1)
        return abs(math.log(a / b)) * max(a, b)

    common = [f for f in seen[0].keys() | seen[1].keys() if seen[1][f] + seen[0][f] >= 3]
    chosen = {f: i for i, f in enumerate(sorted(common, key=lambda f: (-tells(f), f))[:features])}
    # Sparse counts of the sentences that have a chosen feature.
    row, column, count, document = array("q"), array("q"), array("d"), array("q")
    for d, text in enumerate(texts):
        for sentence in SENTENCE_END.split(text):
            own = Counter(chosen[f] for w in sentence.lower().split() for f in word_features(w) if f in chosen)
            if own:
                row.extend([len(document)] * len(own))
                column.extend(own.keys())
                count.extend(own.values())
                document.append(d)
    row, column, count, document = (np.asarray(part) for part in (row, column, count, document))
    x = np.zeros(len(chosen) + 1)
    x[-1] = -3.0
    weight = np.where(labels == 1, 0.5 / n1, 0.5 / n0)
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):  # Adam, on all documents at once
        z = x[-1] + np.bincount(row, count * x[column], len(document))
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        clean = np.bincount(document, -np.logaddexp(0, z), len(labels))  # log of the chance that no sentence is toxic
        odds = np.exp(clean) / np.maximum(-np.expm1(clean), 1e-6)
        slope = np.where(labels == 1, -np.minimum(odds, 1e3), 1.0) * weight
        by_sentence = slope[document] * p
        gradient = np.append(np.bincount(column, by_sentence[row] * count, len(chosen)), by_sentence.sum())
        gradient[:-1] += ridge * x[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        x -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return ToxicityModel({f: float(x[i]) for f, i in chosen.items()}, float(x[-1]), float(labels.mean()))


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int = 2500, longest: int = 20_000) -> tuple[list[str], list[int]]:
    """A bounded sample of labelled texts for `fit`.

    About `per_label` texts of each label, chosen by a hash of doc_id among
    texts of up to `longest` characters.  Rows of the held-out fold, and rows
    without text, label or doc_id, are never in it.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & (crc_fold("doc_id", FOLDS) != HELD_OUT_FOLD)).select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    limit = F.lit(0)
    for label, n in counts.items():
        limit = F.when(F.col("toxic") == label, F.lit(drawn(per_label, n))).otherwise(limit)
    sample = F.broadcast(known.where(draw("doc_id") < limit))  # about 2 * per_label rows of two numbers
    rows = docs.where(F.length("text").between(1, longest)).select("doc_id", "text").join(sample, "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def scored(docs: DataFrame, model: ToxicityModel, sentences: bool = False) -> DataFrame:
    """The toxicity of each whole text: doc_id, held_out, score, predicted.

    With `sentences`, also the offending ones, as an array of (sentence,
    probability), those of 0.5 or more.  NULL and empty texts have no evidence and score 0.
    A row without doc_id counts as held out.  Repeated rows give a row each;
    other columns of `docs` are never read.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("sentence", pa.string()), ("probability", pa.float64())]))

    def score(batches):
        model = known.value
        for part, texts in text_slices(batches):
            columns = {"doc_id": part.column("doc_id"), "held_out": part.column("held_out")}
            columns["score"] = pa.array([model.score(t) for t in texts], pa.float64())
            if sentences:
                columns["sentences"] = pa.array(
                    [[{"sentence": s, "probability": p} for s, p in model.sentences(t) if p >= 0.5] for t in texts], spans
                )
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = ", sentences array<struct<sentence: string, probability: double>>" if sentences else ""
    held_out = F.coalesce(crc_fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(True))
    return (
        docs.select("doc_id", "text", held_out.alias("held_out"))
        .mapInArrow(score, f"doc_id {kind}, held_out boolean, score double{more}")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document of a corpus folder, learned from its labels."""
    docs = read_table(spark, root, "documents")
    return scored(docs, fit(*training_sample(docs, read_table(spark, root, "labels"))))

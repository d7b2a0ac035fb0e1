"""Identify the language of texts with a string kernel.

Two texts are alike by the share of character n-grams, of one to three
letters, that both contain: a blended-spectrum presence kernel, scaled to 1 for
equal texts.  A few landmark texts stand for all others (the Nyström method):
a text is described by its likeness to each landmark, and ridge regression, one
per language against the rest, turns that description into scores.  Scoring a
batch of texts is two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.code_points import code_points
from crease.llm.tables import crc_fold, draw, drawn, read_table, text_slices

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
ORDERS = (1, 2, 3)
MOST_CODES = 1 << 22  # n-gram codes that a table may list
FOLDS, HELD_OUT_FOLD = 4, 2


def laid_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' code points, each text between one zero and two: (points, text of each point, the last two zeros of each).

    An n-gram that begins anywhere but in a text's last two zeros lies within
    that text and its zeros.
    """
    points = code_points("".join(["\0" + t + "\0\0" for t in texts]))
    sizes = np.array([len(t) + max(ORDERS) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    return points, np.repeat(np.arange(len(texts)), sizes), np.concatenate([ends - 2, ends - 1])


@dataclass(frozen=True)
class NGrams:
    """Numbers for the n-grams that landmarks contain."""

    letters: np.ndarray  # code point -> number of its letter; 0 is anything that is no letter
    base: int  # numbers in use
    known: tuple[np.ndarray, ...]  # per order: codes of the landmarks' n-grams, sorted
    tables: tuple[np.ndarray | None, ...]  # per order: n-gram code -> its place in `known`, if there is room for all codes
    size: int

    @staticmethod
    def of(texts: list[str]) -> NGrams:
        common = sorted({c for text in texts for c in text.lower() if c.isalpha()})
        base = len(common) + 1
        letters = np.zeros(0x110000, np.int32 if base ** max(ORDERS) < 1 << 31 else np.int64)
        for i, c in enumerate(common):
            for form in {c, c.upper()}:
                if len(form) == 1:
                    letters[ord(form)] = 1 + i
        points, _, ends = laid_out(texts)
        known, tables = [], []
        for n in ORDERS:
            all_codes = codes(letters[points], n, base)
            known.append(np.unique(np.delete(all_codes, ends[ends < len(all_codes)])))
            table = None
            if base**n <= MOST_CODES:
                table = np.full(base**n, -1, np.int32)
                table[known[-1]] = np.arange(len(known[-1]))
            tables.append(table)
        return NGrams(letters, base, tuple(known), tuple(tables), sum(map(len, known)))

    def places(self, order: int, found: np.ndarray) -> np.ndarray:
        """The place of each n-gram code among the known ones of its order, -1 for others."""
        if self.tables[order] is not None:
            return self.tables[order][found]
        known = self.known[order]
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        return np.where(known[at] == found, at, -1)

    def presence(self, texts: list[str]) -> np.ndarray:
        """One row per text, with 1 for each known n-gram that it contains."""
        width = self.size + 1  # the first column takes what is unknown
        there = np.zeros(len(texts) * width, np.float32)
        points, rows, ends = laid_out(texts)
        letters, starts = self.letters[points], rows * width
        before = 1
        for order, n in enumerate(ORDERS):
            places = self.places(order, codes(letters, n, self.base))
            places[ends[ends < len(places)]] = -1
            there[starts[: len(places)] + np.where(places < 0, 0, places + before)] = 1
            before += len(self.known[order])
        return there.reshape(len(texts), width)[:, 1:]


def codes(letters: np.ndarray, n: int, base: int) -> np.ndarray:
    """The code of the n-gram at each position."""
    found = letters[: len(letters) - n + 1]
    for i in range(1, n):
        found = found * base + letters[i : len(letters) - n + 1 + i]
    return found


def likeness(presence: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The kernel between texts, given by row: the n-grams that both contain, scaled to 1 for equal texts.

    The counts are whole numbers, so they come out the same however many texts
    are compared at once.
    """
    sizes = np.maximum(presence.sum(axis=1, dtype=np.float64), 1)
    return (presence @ others.T) / np.sqrt(sizes[:, None] * np.maximum(others.sum(axis=1, dtype=np.float64), 1))


@dataclass(frozen=True)
class LanguageModel:
    ngrams: NGrams
    landmarks: np.ndarray  # landmarks by n-grams
    weights: np.ndarray  # landmarks by languages
    languages: list[str]

    def scores(self, texts: list[str]) -> np.ndarray:
        """A score per text and language, near 1 for the text's own and near 0 for others."""
        # Rounded, since the last digits of sums depend on how many texts are scored at once.
        return np.round(likeness(self.ngrams.presence(texts), self.landmarks) @ self.weights, 9)


def fit(texts: list[str], languages: list[str], landmarks: int = 96, ridge: float = 1e-3) -> LanguageModel | None:
    """Learn from labelled texts; the landmarks are dealt evenly over the languages.  None if there are no texts."""
    names = sorted(set(languages))
    if not names:
        return None
    by_language = [[t for t, own in zip(texts, languages) if own == name] for name in names]
    each = max(1, landmarks // len(names))
    chosen = [t for own in by_language for t in own[:each]]
    ngrams = NGrams.of(chosen)
    marks = ngrams.presence(chosen)
    kernel = np.concatenate([likeness(ngrams.presence(texts[i : i + 256]), marks) for i in range(0, len(texts), 256)])
    between = likeness(marks, marks)
    own = np.array(languages)[:, None] == np.array(names)[None, :]
    # Ridge regression in the space that the landmarks span; each language weighs the same.
    weight = (1 / own.sum(axis=0))[own.argmax(axis=1)][:, None]
    normal = kernel.T @ (kernel * weight) + ridge * between + 1e-8 * np.eye(len(chosen))
    solved = np.linalg.solve(normal, kernel.T @ (own * weight))
    return LanguageModel(ngrams, marks, solved, names)


def training_sample(docs: DataFrame, per_language: int = 300, in_all: int = 6000, longest: int = 20_000) -> tuple[list[str], list[str]]:
    """A bounded sample of labelled texts for `fit`.

    About `per_language` texts of each language, about `in_all` at most,
    chosen by a hash of doc_id among texts of up to `longest` characters.
    Rows of the held-out fold, and rows without text, language or doc_id, are
    never in it.
    """
    known = docs.where((crc_fold("doc_id", FOLDS) != HELD_OUT_FOLD) & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    wanted = min(per_language, max(1, in_all // max(1, len(counts))))
    limits = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(drawn(wanted, n)).cast("long"))]) if counts else F.create_map()
    rows = (
        known.where(draw("doc_id") < limits[F.col("lang")]).where(F.length("text").between(1, longest)).select("doc_id", "lang", "text").collect()
        if counts
        else []
    )
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], r["text"]))
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def predictions(model: LanguageModel | None, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its score within 0 and 1; 'und' and 0 for texts without a letter."""
    if not model:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    scores = np.concatenate([model.scores(texts[i : i + 256]) for i in range(0, len(texts), 256)])
    lettered = np.array([LETTER.search(t) is not None for t in texts])
    names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(scores.argmax(axis=1), lettered)]
    return names, np.where(lettered, np.clip(scores.max(axis=1), 0, 1), 0).astype(float)


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of each whole text: doc_id, held_out, lang_pred, score.

    `lang_pred` is the language with the highest score (the first by name on a
    tie), and `score` that score within 0 and 1.  Texts that are NULL or have
    no letter get 'und' and 0, and so do all if nothing could be learned.  A
    row without doc_id counts as held out.  Repeated rows give a row each;
    other columns of `docs` are never read.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for part, texts in text_slices(batches, chars=1_000_000):
            names, scores = predictions(known.value, texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(crc_fold("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(True))
    return docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double"
    )


def in_known_language(docs: DataFrame, model: LanguageModel | None, least: float = 0.2) -> DataFrame:
    """The rows of `docs`, with all columns, whose text is in a known language with a score of `least` or more.

    If nothing could be learned (`model` is None), every text with a letter stays.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for part, texts in text_slices(batches, chars=1_000_000):
            if known.value is None:
                yield part.filter(pa.array([LETTER.search(t) is not None for t in texts]))
                continue
            names, scores = predictions(known.value, texts)
            yield part.filter(pa.array([n != UNDETERMINED and s >= least for n, s in zip(names, scores)]))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document of a corpus folder, learned from its labelled documents."""
    docs = read_table(spark, root, "documents")
    return identified(docs, fit(*training_sample(docs)))

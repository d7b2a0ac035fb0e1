"""Count the tokens of texts under a byte-level vocabulary without encoding them.

Most words of a text are in the vocabulary as they stand.  Which of those the
encoder really keeps whole is proved once from the merges (`BytePairs.whole`):
such a word counts as one token, and only the rest is merged.

A blank between two visible characters always begins a new word, so texts are
cut there and each distinct piece is counted once per worker and remembered.
"""

from __future__ import annotations

import functools
import json
import os
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.byte_pairs import BytePairs
from crease.llm.tables import read_table, text_slices
from crease.llm.word_codec import byte_characters

# How byte-level vocabularies part a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beside a blank, white space changes how the blank is parted.
BLANK_BY_SPACE = regex.compile(r"\s |^ | $| \s")
REMEMBERED_PIECES = 500_000


class TokenCounter(dict):
    """Maps a piece of text, with the blank before it, to its number of tokens."""

    def __init__(self, tokenizer_json: str):
        self.model = BytePairs(tokenizer_json)
        self.characters = byte_characters()
        self.special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self.words: dict[str, int] = {}

    def word(self, word: str) -> int:
        """The tokens of one word: one if the vocabulary keeps it whole, else as many as merging leaves."""
        count = self.words.get(word)
        if count is None:
            if len(self.words) >= REMEMBERED_PIECES:
                self.words.clear()
            coded = word.encode().decode("latin-1").translate(self.characters)
            count = self.words[word] = 1 if coded in self.model.whole else len(self.model.merge(coded))
        return count

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        count = self[piece] = sum(map(self.word, WORDS.findall(piece)))
        return count

    def count(self, text: str) -> int:
        """The tokens of a whole text; the vocabulary's special strings count as one each."""
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count, parts))
        if BLANK_BY_SPACE.search(text):
            return sum(map(self.word, WORDS.findall(text)))
        first, *rest = text.split(" ")
        return self[first] + sum([self[" " + piece] for piece in rest])


@functools.lru_cache(maxsize=2)
def counter(tokenizer_path: str) -> TokenCounter:
    """The counter of a tokenizer file, built once per Python worker."""
    return TokenCounter(Path(tokenizer_path).read_text(encoding="utf-8"))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether these are more than `limit`.

    Columns doc_id, n_bytes, n_tokens, over_limit.  A NULL text counts as
    empty: 0 bytes, 0 tokens.  Repeated rows give a row each; other columns of
    `docs` are ignored.
    """

    def count(batches):
        of = counter(tokenizer_path)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"), pa.array([of.count(t) for t in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    return (
        docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
        .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document of a corpus folder, with the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, root, "documents"), path)

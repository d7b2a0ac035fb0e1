"""Encode texts to token ids and back with a word-level byte-pair vocabulary.

For vocabularies that drop white space and mark word ends.  White space always
parts words there, so a text's ids are those of its white-space-separated
pieces in a row, and each distinct piece is encoded once per worker and
remembered.  Long words are encoded by the prefix method of `byte_pairs`.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from crease.llm.byte_pairs import BytePairs
from crease.llm.tables import read_table, text_slices

# White space as the tokenizer's patterns see it: Unicode's White_Space property.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Characters that str.split takes for white space besides those.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
REMEMBERED_PIECES = 500_000
# The commonest kind of piece: Latin letters, then perhaps punctuation.  Normalising it only lowers its case.
PLAIN_PIECE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(others)) for b in range(256)}


def pieces(text: str) -> list[str]:
    """The text's pieces between white space."""
    if SEPARATORS.search(text):
        return [p for p in WHITE_SPACE.split(text) if p]
    return text.split()


class WordCodec(dict):
    """Maps a piece of text without white space to its ids, as text.

    Ids are written in decimal and joined by blanks; decoding joins the token
    strings by blanks, as a tokenizer without a decoder of its own does.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = BytePairs(tokenizer_json)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.words: dict[str, str] = {}
        self.id_text = {token: str(i) for token, i in self.model.vocab.items()}
        self.token_of = {str(i): token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.characters = byte_characters()
        # The short way for plain pieces holds if the tokenizer itself takes a sample of them so.
        sample = "Straße,"
        self.lowers = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normal(sample))] == [
            "straße".encode().decode("latin-1").translate(self.characters),
            ",",
        ]

    def normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def word(self, word: str) -> str:
        """The ids of a word in the vocabulary's own characters."""
        if len(self.words) >= REMEMBERED_PIECES:
            self.words.clear()
        self.words[word] = ids = " ".join([self.id_text[t] for t in self.model.encode(word)])
        return ids

    def parts(self, piece: str) -> Iterator[str]:
        """The ids of each word and special token of a piece."""
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                yield str(self.special[part])
            elif part:
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normal(part)):
                    yield self.words.get(word) or self.word(word)

    def __missing__(self, piece: str) -> str:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = ids = self.encode_piece(piece)
        return ids

    def plain_words(self, piece: str) -> list[str] | None:
        """The words of a plain piece in the vocabulary's own characters; None for any other piece."""
        plain = self.lowers and PLAIN_PIECE.fullmatch(piece)
        if not plain:
            return None
        word, marks = plain.groups()
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        return [word, marks] if marks else [word]

    def encode_piece(self, piece: str) -> str:
        """The ids of a piece, without remembering it."""
        if words := self.plain_words(piece):
            found = [self.words.get(word) or self.word(word) for word in words]
        else:
            found = list(self.parts(piece))
        return " ".join(found)

    def encode_text(self, text: str) -> str:
        """The whole text's ids in decimal, joined by blanks."""
        return " ".join([ids for ids in map(self.__getitem__, pieces(text)) if ids])

    def decode(self, ids: str) -> str:
        """The text of ids written in decimal: their token strings joined by blanks."""
        return " ".join(map(self.token_of.__getitem__, ids.split()))

    def there_and_back(self, text: str) -> tuple[str, str]:
        """The whole text's ids, and the text that these decode to."""
        ids = self.encode_text(text)
        return ids, self.decode(ids)


@functools.lru_cache(maxsize=2)
def codec(tokenizer_path: str) -> WordCodec:
    """The codec of a tokenizer file, built once per Python worker."""
    return WordCodec(Path(tokenizer_path).read_text(encoding="utf-8"))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids and decoded text of every document: doc_id, ids, decoded.

    `ids` is in decimal, joined by blanks.  A NULL text counts as empty and
    gives no ids and ''.  Repeated rows give a row each; other columns of
    `docs` are ignored.
    """

    def encode(batches):
        to_ids = codec(tokenizer_path)
        for part, texts in text_slices(batches):
            ids, decoded = zip(*map(to_ids.there_and_back, texts))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(ids, pa.string()),
                    pa.array(decoded, pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, _schema(docs, "ids string, decoded string"))


def _schema(docs: DataFrame, rest: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {rest}"


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document, how many tokens it has and digests of its ids and decoded text.

    Columns doc_id, n_tokens, ids_sha256, decoded_sha256.  The same encoding
    as `encode_documents`, without sending ids and decoded texts back from the
    Python workers.
    """

    def digest(batches):
        to_ids = codec(tokenizer_path)
        for part, texts in text_slices(batches):
            rows = []
            for text in texts:
                ids, decoded = to_ids.there_and_back(text)
                rows.append(
                    (ids.count(" ") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                )
            counts, id_digests, text_digests = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_digests), pa.array(text_digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, _schema(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    )


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Encoding digests of every document of a corpus folder, with the word-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(read_table(spark, root, "documents"), path)

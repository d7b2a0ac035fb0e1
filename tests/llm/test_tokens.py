"""Encoding, counting and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm import packing, token_counts, word_codec

# Made up for the tests: accents, other scripts, special strings, odd white space.
TEXTS = [
    None, "", "  ", "Plain words, twice. Plain words, twice.", "a<|endoftext|>b <|startoftext|>", "İstanbul ΟΔΟΣ",
    "a\x1cb c\x85d", "it's they'LL 've'll 12,345!!", "漢字かな é é", "a  b\n c \n", "x" * 300, "one " * 9000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(n):
    chance = random.Random(3)
    return ["".join(chance.choice("ab'sté  ÀΣß<|>1漢\ń\x1f\xa0\n") for _ in range(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_codec_equals_the_library():
    library, own = Tokenizer.from_file(path("word_bpe_49k.json")), word_codec.codec(path("word_bpe_49k.json"))
    for text in [t or "" for t in TEXTS] + random_texts(500):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode_text(text) == " ".join(map(str, ids))
        assert own.decode(own.encode_text(text)) == library.decode(ids, skip_special_tokens=False)


def test_a_wrong_id_shows_in_the_decoded_text():
    own = word_codec.WordCodec(word_codec.Path(path("word_bpe_49k.json")).read_text(encoding="utf-8"))
    ids, right = own.there_and_back("plain")
    own.clear()
    own.words.clear()
    own.id_text = dict.fromkeys(own.id_text, str(int(ids.split()[0]) + 1))
    assert own.there_and_back("plain")[1] != right


def test_prefix_method_equals_merging():
    model = word_codec.codec(path("word_bpe_49k.json")).model
    chance = random.Random(5)
    for _ in range(2000):
        word = "".join(chance.choice("aaetinghsu") for _ in range(chance.randint(1, 14)))
        assert model.encode(word) == model.merge(word)


def test_encoding_digests(spark, docs):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    found = word_codec.encoding_digests(docs, path("word_bpe_49k.json"))
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        want.append((row.doc_id, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert word_codec.encode_documents(docs.limit(0), path("word_bpe_49k.json")).collect() == []


def test_token_counts(docs):
    library, own = Tokenizer.from_file(path("byte_bpe_50k.json")), token_counts.counter(path("byte_bpe_50k.json"))
    for text in random_texts(500):
        assert own.count(text) == len(library.encode(text, add_special_tokens=False))
    found = token_counts.token_counts(docs, path("byte_bpe_50k.json")).collect()
    want = []
    for row in docs.collect():
        text = row.text or ""
        n = len(library.encode(text, add_special_tokens=False))
        want.append((row.doc_id, len(text.encode()), n, n > 1024))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("seed", range(10))
def test_plan_uses_every_piece_once_and_fits(seed):
    chance = random.Random(seed)
    capacity = chance.choice([10, 50, 300])
    counts = {chance.randint(1, capacity): chance.choice([1, 2, 5, 1000]) for _ in range(chance.randint(1, 60))}
    used = dict.fromkeys(counts, 0)
    for members, times in packing.combinations(counts, capacity):
        assert times > 0 and sum(n * copies for n, copies in members) <= capacity
        for n, copies in members:
            used[n] += copies * times
    assert used == counts


def test_plan_fills_exactly_where_lengths_allow():
    # 30 tokens: 7 + 3, and twice 7 + 2 + 1.
    assert sum(times for _, times in packing.combinations({7: 3, 3: 1, 2: 2, 1: 2}, 10)) == 3


@pytest.mark.parametrize("seed", range(20))
def test_a_filling_is_found_whenever_there_is_one(seed):
    chance = random.Random(seed)
    capacity = chance.choice([12, 40])
    counts = {chance.randint(1, capacity): chance.choice([1, 1, 2, 3]) for _ in range(chance.randint(1, 9))}
    sums = packing.Sums(counts, capacity)
    for length in sorted(counts, reverse=True):
        left = [n for n, c in sums.counts.items() for _ in range(c - (n == length))]
        exact = any(sum(own) == capacity - length for k in range(4) for own in itertools.combinations(left, k))
        found = sums.filling(length)
        assert (found is not None) == exact
        if found is not None:
            assert sum(found) == capacity - length and sums.enough([length, *found])
        sums.take(length, 1)


def test_packed_pieces_are_whole_and_gapless(docs):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = packing.packed(docs, path("word_bpe_49k.json"), capacity=1000).collect()
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        for n, at in enumerate(range(0, len(ids), 1000)):
            own = np.array(ids[at : at + 1000], "<u4")
            want.append((row.doc_id, n, at, len(own), own.tobytes()))
    assert sorted(((*r[:4], bytes(r.ids)) for r in rows), key=repr) == sorted(want, key=repr)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1000
    assert packing.packed(docs.limit(0), path("word_bpe_49k.json")).collect() == []


def test_packed_documents_have_checksums_of_their_ids(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = [(*r[:4], zlib.crc32(r.ids)) for r in packing.packed(docs, path("word_bpe_49k.json")).collect()]
    found = packing.packed_documents(spark, scratch)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert sorted((tuple(r)[:5] for r in found.collect()), key=repr) == sorted(want, key=repr)

"""Mine phrases of words that belong together, by prefix-free parsing.

Certain words, chosen by a hash, cut every text into chunks that overlap by
three words.  Where texts share a passage they share its chunks too, so the
corpus shrinks to a dictionary of distinct chunks with their frequencies.
Phrases are counted in the dictionary alone, each chunk weighted by its
frequency.  A phrase belongs to the chunk in whose own part it begins, so the
overlaps count once.

A phrase can be frequent only if each pair of neighbours in it is.  So pairs are
counted first, by hash, and the frequent ones go to all tasks as a bit map of
fixed size.  It can let a rare phrase through to be counted, but never holds a
frequent one back.

A piece of text ends at a punctuation mark or line break; phrases stay within a
piece.  A word is what stands between blanks or tabs, with A-Z in lower case.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.ratios import WHOLE
from crease.llm.shingles import mixed
from crease.llm.tables import read_table, spread_join, stored, text_slices

UNKNOWN = "und"
LONGEST = 4  # words of a phrase
BREAK = b"."  # stands for any end of a piece
BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)
CUTS = 24  # one word in so many begins a chunk

MAP_BITS = 1 << 27  # 16 MB
PART_BITS = 1 << 15  # of a bit map that Spark builds


def tokens(text: str) -> list[bytes]:
    """The text's words, and a break after each piece."""
    return text.encode().translate(BYTES).replace(BREAK, b" . ").split()


def chunk_starts(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the blank-joined words begins, and whether it begins a chunk: a hash of its first four bytes decides."""
    data = np.frombuffer(words + b"    ", np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data[:-4] == 32) + 1])
    head = data[starts].astype(np.uint64)
    within = np.ones(len(starts), bool)
    for i in range(1, 4):
        letter = data[starts + i]
        within &= letter != 32
        head = head << np.uint64(8) | letter * within
    return starts, (head * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(CUTS) == 0


def chunks(text: str) -> list[bytes]:
    """The text's chunks, as words joined by blanks.

    Each reaches from one chosen word to the next and on over three words of
    the next chunk.  Whoever reads a chunk finds its own part again: it ends
    before the first chosen word behind the start.
    """
    words = b" ".join(tokens(text))
    if not words:
        return []
    starts, chosen = chunk_starts(words)
    chosen[0] = True
    firsts = np.flatnonzero(chosen)
    # The end of a word is one blank before the next.
    ends = np.append(starts, [len(words) + 1] * LONGEST)[np.append(firsts[1:], len(starts)) + LONGEST - 1] - 1
    return [words[s:e] for s, e in zip(starts[firsts].tolist(), ends.tolist())]


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """All distinct chunks of each language: lang, chunk, n (how often it occurs)."""

    def parse(batches):
        for part, texts in text_slices(batches):
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(part.column("lang").to_pylist(), texts):
                found[lang].update(chunks(text))
            for lang, counts in found.items():
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(counts), pa.string()),
                        pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                        pa.array(counts.values(), pa.int64()),
                    ],
                    ["lang", "chunk", "n"],
                )

    by_lang = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return by_lang.mapInArrow(parse, "lang string, chunk string, n bigint").groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def pair_map(pairs: DataFrame) -> np.ndarray:
    """A map with a bit set for each hash in the column `pair`; Spark builds it in parts, of which there is a fixed number."""
    # Spark numbers the bits of a map from 1.
    bit = F.col("pair").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    parts = pairs.groupBy((F.bitmap_bucket_number(bit) - 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((MAP_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def in_map(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    slots = pairs & (MAP_BITS - 1)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def joined(words: pa.Array, places: np.ndarray, length: int) -> pa.Array:
    """The phrases of `length` words that begin at the places."""
    parts = [words.take(pa.array(places + i)) for i in range(length)]
    return pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]


class ChunkWords:
    """The words of many chunks in one row, as numbers, with the places where a phrase may begin."""

    def __init__(self, chunk: pa.Array, n: pa.Array):
        lists = pc.split_pattern(chunk, " ")
        words = lists.flatten().dictionary_encode()
        self.words, self.size = words, len(words.dictionary)
        self.numbers = words.indices.to_numpy().astype(np.int64)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        starts = np.concatenate([[0], ends[:-1]])
        stop = pc.equal(words.dictionary, BREAK.decode()).to_numpy(zero_copy_only=False)[self.numbers]
        cut = chunk_starts(b" ".join(words.dictionary.cast(pa.binary()).to_pylist()))[1][self.numbers]
        cut[starts] = False
        # Own words stand before the chunk's first cut.
        seen = np.cumsum(cut)
        own = seen == np.repeat(seen[starts], ends - starts)
        self.weights = np.repeat(n.to_numpy(), ends - starts)
        self.places = np.flatnonzero(own & ~stop)
        # How many words follow up to the end of the chunk or piece, the word itself included.
        at = np.arange(len(words))
        last = np.zeros(len(words), bool)
        last[ends - 1] = True
        ending = np.where(stop, at, np.where(last, at + 1, len(words)))
        self.reach = np.minimum.accumulate(ending[::-1])[::-1] - at

    def pairs(self, lang: str) -> np.ndarray:
        """A hash of the two words that begin at each place but the last, which differs by language."""
        known = map(xxhash.xxh3_64_intdigest, self.words.dictionary.cast(pa.binary()).to_pylist())
        hashes = np.fromiter(known, np.uint64, self.size)[self.numbers]
        seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        return mixed((hashes[:-1] ^ seed) * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]).view(np.int64)

    def counted(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct phrases that begin at the places: one place of each, and its count."""
        codes = self.numbers[places]
        for i in range(1, length):
            if i > 1:  # keep codes small
                codes = np.unique(codes, return_inverse=True)[1]
            codes = codes * self.size + self.numbers[places + i]
        _, first, which = np.unique(codes, return_index=True, return_inverse=True)
        return places[first], np.bincount(which, self.weights[places], len(first)).astype(np.int64)


def by_language(batches, words: int = 1_000_000):
    """The chunks in blocks of about so many words, each of one language: language, chunk, n."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column("chunk"))).as_py() or 0
        if size >= 6 * words:
            yield from one_language_each(held)
            held, size = [], 0
    yield from one_language_each(held)


def one_language_each(batches):
    if batches:
        table = pa.Table.from_batches(batches).combine_chunks()
        for lang in pc.unique(table.column("lang")).to_pylist():
            own = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
            yield lang, own.column("chunk").chunk(0), own.column("n").chunk(0)


def frequent_pairs(dictionary: DataFrame, least: int) -> DataFrame:
    """The hashes, in column `pair`, of all pairs of neighbouring words that occur `least` times."""

    def count(batches):
        for lang, chunk, n in by_language(batches):
            block = ChunkWords(chunk, n)
            places = block.places[block.reach[block.places] >= 2]
            pairs, which = np.unique(block.pairs(lang)[places], return_inverse=True)
            counts = np.bincount(which, block.weights[places], len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "f"])

    return dictionary.mapInArrow(count, "pair bigint, f bigint").groupBy("pair").agg(F.sum("f").alias("f")).where(F.col("f") >= least).select("pair")


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """How often each phrase of up to four words occurs in each language, if `least` times at least.

    Columns lang, words (the phrase's length), phrase, f.  The phrase of no
    words, '', counts all words of a language.
    """
    dictionary = stored(chunk_dictionary(docs), "chunks")
    frequent = docs.sparkSession.sparkContext.broadcast(pair_map(frequent_pairs(dictionary, least)))

    def count(batches):
        for lang, chunk, n in by_language(batches):
            block = ChunkWords(chunk, n)
            words = block.words.cast(pa.string())
            good = np.append(in_map(frequent.value, block.pairs(lang)), False)
            places = block.places
            for length in range(LONGEST + 1):
                if length > 1:  # each word but the last begins a frequent pair
                    places = places[(block.reach[places] >= length)]
                    places = places[good[places + length - 2]]
                if length:
                    first, counts = block.counted(places, length)
                    phrases = joined(words, first, length)
                else:
                    phrases, counts = pa.array([""]), np.array([block.weights[places].sum()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), length, np.int32)), phrases, pa.array(counts)],
                    ["lang", "words", "phrase", "f"],
                )

    counts = dictionary.mapInArrow(count, "lang string, words int, phrase string, f bigint").groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f"))
    return stored(counts.where((F.col("f") >= least) | (F.col("words") == 0)), "phrases")


def part(first: Column | int, words: Column | int) -> Column:
    """Some of the words in the array column `w`, as a phrase."""
    return F.array_join(F.slice("w", first, words), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of two to four words that hold together best, for each language.

    Columns lang, rank, phrase, a, l, r, n, score.  `a` counts the phrase's
    occurrences, `n` those of all words.  A phrase is as strong as its weakest
    cut into two parts, which occur `l` and `r` times: score = 2000000 * a / (l
    + r), rounded down; of equal cuts the first counts.  A phrase gives way to
    a longer one that holds it and occurs at least 0.8 times as often.  Ties in
    score go to the more frequent phrase, then to the first by its bytes.

    NULL texts have no words; a NULL language is 'und'.  Repeated rows count
    each time, and other columns are never read.
    """

    def parts_of(length: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda at: part(at, length))

    counts = phrase_counts(docs, least)
    phrases = counts.where("words > 1").withColumn("w", F.split("phrase", " "))
    longer = phrases.where("words > 2").select(
        "lang",
        "f",
        F.explode(F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), parts_of)))).alias("phrase"),
    )
    within = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longest_f"))
    # All parts of all phrases are far more than the files that hold the phrases, so they are not broadcast.
    left = phrases.join(within.hint("merge"), ["lang", "phrase"], "left").where(F.expr("longest_f is null or 100 * longest_f < 80 * f"))

    cut = left.select("lang", "phrase", F.col("f").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.size("w")).alias("rest")
    )
    parts = counts.where(f"words between 1 and {LONGEST - 1}")
    with_l = spread_join(cut, parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"], "phrase")
    with_r = spread_join(with_l, parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"], "phrase")
    score = F.call_function("div", (F.col("a").cast(WHOLE) * F.lit(2_000_000).cast(WHOLE)).cast(WHOLE), F.col("l").cast(WHOLE) + F.col("r"))
    weakest = with_r.withColumn("score", score.cast("long")).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")

    best = ranked(ranked(scored.withColumn("share", F.pmod(F.hash("phrase"), F.lit(64))), top, "share"), top)
    words = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def ranked(scored: DataFrame, top: int, *shares: str) -> DataFrame:
    """The first `top` phrases of each language, or of each of its shares, with their rank."""
    order = Window.partitionBy("lang", *shares).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).drop(*shares)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language in a corpus folder's documents."""
    return collocations(read_table(spark, root, "documents"))

"""Group documents whose texts are copies or near copies of one another.

Two texts are near copies if they share at least 0.8 of their runs of five
words (those in both, of those in either).

1. Equal texts are one node from here on, however many copies there are.
2. Each node gets a ProbMinHash sketch: every run of words, weighted by whether
   it is repeated, sends marks to random registers at random times, sooner the
   heavier it is; a register keeps the run that came first, and marks later than
   the last register's are never drawn.  Two sketches agree in a register with
   the probability of their texts' weighted likeness.
3. Registers are cut into bands.  Nodes that agree in a band share a bucket.
   Comparing all of a bucket would take the square of its size, so each member
   is compared with its first, last and most central one.  The central one,
   most like those it was compared with, is the text that edited copies stem
   from, and links copies that are not close enough to each other.
4. Pairs whose sketches are alike enough are verified on their whole texts, and
   so are all pairs of buckets of two or three: where one text repeats a passage
   often and its near copy does not, their sketches are less alike than they are.
   Each node's best pair goes first; pairs that this has already brought
   together need no more work.
5. Verified pairs are joined to groups.
6. In a large bucket that still holds several groups, whatever is outside its
   largest group is compared with all of the bucket, on whole texts.  This goes
   block by block, as products of matrices, and blocks are dealt to all tasks.
   So no link between members of a bucket is missed.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import components
from crease.llm.shingles import mixed, shingles
from crease.llm.tables import read_table, spread_join, stored, text_slices

LIKENESS = 0.8
BANDS, ROWS = 25, 5
#: The weight of a run that occurs more than once in its text.  A text may repeat what its near copy has once,
#: so it must be low: at 1.5, two texts with a likeness of 0.8 agree in 0.7 of the registers or more.
REPEATED = 1.5
#: Buckets with more than one in so many of all entries are heavy; so there are no more heavy ones than this.
HEAVY = 5000
# Five standard deviations of a sketch's estimate around 0.8.
MARGIN = 5 * math.sqrt(LIKENESS * (1 - LIKENESS) / (BANDS * ROWS))
#: Members and bytes of run sets in a block of a large bucket, on average.
BLOCK_MEMBERS, BLOCK_BYTES = 128, 2_000_000
STEP = 0x9E3779B97F4A7C15


def sketch(runs: np.ndarray, weights: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """For each register the run whose mark came first.

    A run's marks are a Poisson process of the rate of its weight.  Marks are
    drawn for all runs at once, in rounds; a run whose last mark came later
    than every register's first one is done.
    """
    first = np.full(registers, np.inf)
    kept = np.zeros(registers, np.uint64)
    time, drawn = np.zeros(len(runs)), 0
    usual = registers * (math.log(registers) + 2)  # marks that fill all registers, as a rule
    while len(runs):
        each = max(1, math.ceil(usual / len(runs)))
        steps = (np.arange(drawn, drawn + each, dtype=np.uint64) + np.uint64(1)) * np.uint64(STEP)
        random = mixed(runs[:, None] + steps[None, :])
        waits = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        places = (mixed(random) % np.uint64(registers)).astype(np.int64).ravel()
        late_to_early = np.argsort(-times, axis=None, kind="stable")
        own_first, own = np.full(registers, np.inf), np.zeros(registers, np.uint64)
        own_first[places[late_to_early]] = times.ravel()[late_to_early]  # the earliest is written last
        own[places[late_to_early]] = np.repeat(runs, each)[late_to_early]
        sooner = own_first < first
        first[sooner], kept[sooner] = own_first[sooner], own[sooner]
        going = times[:, -1] < first.max()
        runs, weights, time, drawn = runs[going], weights[going], times[going, -1], drawn + each
    return kept


def sketch_documents(batches):
    """doc_id and digest as they are, with the hash of each band and a byte of each register; NULL without words."""
    band_factors = mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    band_numbers = mixed(np.arange(BANDS, dtype=np.uint64))
    for part, texts in text_slices(batches):
        bands, marks = [], []
        for text in texts:
            runs, counts = shingles(text)
            if not len(runs):
                bands.append(None)
                marks.append(None)
                continue
            kept = sketch(runs, np.where(counts > 1, REPEATED, 1.0))
            bands.append(mixed((kept.reshape(BANDS, ROWS) * band_factors).sum(axis=1, dtype=np.uint64) + band_numbers).view(np.int64))
            marks.append(kept.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("digest"), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
            ["doc_id", "digest", "bands", "marks"],
        )


def run_sets(batches):
    """The digest of each text with its runs of words, as sorted 32-bit hashes."""
    for part, texts in text_slices(batches):
        sets = [np.unique(shingles(t)[0].astype(np.uint32)).tobytes() for t in texts]
        yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(sets, pa.binary())], ["digest", "value"])


def same_marks(a: bytes, b: bytes) -> float:
    """The share of registers that two sketches agree in."""
    return float(np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)))


def jaccard(a: bytes, b: bytes) -> float:
    """The share of runs in both texts, of those in either."""
    a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def compare(alike, batches):
    for part in batches:
        found = [alike(a, b) for a, b in zip(part.column("of_a").to_pylist(), part.column("of_b").to_pylist())]
        yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(found, pa.float64())], ["a", "b", "likeness"])


def likeness(pairs: DataFrame, values: DataFrame, alike) -> DataFrame:
    """Pairs (a, b) with `alike` of their values; `values` has columns digest and value."""
    of_a, of_b = (values.select(F.col("digest").alias(n), F.col("value").alias(f"of_{n}")) for n in "ab")
    return pairs.join(of_a, "a").join(of_b, "b").mapInArrow(partial(compare, alike), "a binary, b binary, likeness double")


def shared_counts(a: list[np.ndarray], b: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many runs each set of `a` (rows) has in common with each set of `b` (columns)."""
    both = np.intersect1d(np.unique(np.concatenate(a)), np.unique(np.concatenate(b)), assume_unique=True)
    counts = np.zeros((len(a), len(b)), np.float32)
    if not len(both):
        return counts
    entries = []
    for sets in (a, b):
        runs, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(both, runs), len(both) - 1)
        known = both[at] == runs
        order = np.argsort(at[known], kind="stable")
        entries.append((at[known][order], rows[known][order], len(sets)))
    for start in range(0, len(both), columns):
        parts = []
        for at, rows, size in entries:
            low, high = np.searchsorted(at, [start, start + columns])
            part = np.zeros((size, columns), np.float32)
            part[rows[low:high], at[low:high] - start] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts


def link_blocks(batches):
    """Pairs of groups (a, b) with near copies among the members of two blocks, each pair once per two blocks."""
    for batch in batches:
        links = set()
        for row in range(batch.num_rows):
            blocks = [batch.column(name)[row].as_py() for name in ("of_a", "of_b")]
            a, b = ([np.frombuffer(m["value"], np.uint32) for m in members] for members in blocks)
            both = shared_counts(a, b)
            either = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - both
            roots_a, roots_b = ([m["root"] for m in members] for members in blocks)
            near = np.argwhere(both / either >= LIKENESS)
            links |= {(min(x, y), max(x, y)) for x, y in ((roots_a[i], roots_b[j]) for i, j in near) if x != y}
        smaller, larger = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(smaller, pa.binary()), pa.array(larger, pa.binary())], ["a", "b"])


def links_left(large: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of groups (a, b) that near copies in a shared bucket link.

    `large` has the members (bucket, digest) of large buckets.  Members of one
    group need no comparison, so all outside a bucket's largest group meet all
    of the bucket.
    """
    placed = stored(
        large.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select("bucket", "digest", F.coalesce("root", "digest").alias("root")),
        "bucket-groups",
    )
    sizes = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("size"))
    mixed_buckets = sizes.groupBy("bucket").agg(F.max(F.struct("size", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    members = stored(
        spread_join(placed, mixed_buckets, ["bucket"], "digest").join(sets, "digest").select("bucket", "digest", "root", "value", (F.col("root") == F.col("main")).alias("in_main")),
        "mixed-buckets",
    )

    def blocks_for(which: str) -> Column:
        rows, size = F.count(F.when(F.expr(which), 1)), F.sum(F.when(F.expr(which), F.length("value")))
        return F.greatest(F.ceil(rows / BLOCK_MEMBERS), F.ceil(size / BLOCK_BYTES)).cast("int")

    cut = stored(members.groupBy("bucket").agg(blocks_for("not in_main").alias("others"), blocks_for("in_main").alias("mains")), "block-counts")
    # The blocks of a bucket are numbered through, those outside the main group first.
    number = F.expr("if(in_main, others + pmod(xxhash64(digest), mains), pmod(xxhash64(digest), others))").cast("int")
    blocks = stored(
        spread_join(members, cut, ["bucket"], "digest").groupBy("bucket", number.alias("block")).agg(F.collect_list(F.struct("root", "value")).alias("members")),
        "blocks",
    )
    pairs = cut.select("bucket", "others", "mains", F.explode(F.expr("sequence(0, others - 1)")).alias("block_a")).select(
        "bucket", "block_a", F.explode(F.expr("sequence(block_a, others + mains - 1)")).alias("block_b")
    )
    of_a, of_b = (blocks.select("bucket", F.col("block").alias(f"block_{n}"), F.col("members").alias(f"of_{n}")) for n in "ab")
    met = pairs.join(of_a, ["bucket", "block_a"]).join(of_b, ["bucket", "block_b"]).select("of_a", "of_b")
    return met.mapInArrow(link_blocks, "a binary, b binary").distinct()


def ordered(a: Column, b: Column) -> Column:
    return F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))


def pairs_with(members: DataFrame, *others: str) -> DataFrame:
    """Distinct pairs of each member with the nodes in the columns `others`."""
    both = F.explode(F.array(*[ordered(F.col("digest"), F.col(o)) for o in others]))
    return members.select(both.alias("pair")).select("pair.a", "pair.b").where("a < b").distinct()


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """The members of each bucket that several nodes share: bucket, digest, and the bucket's first, last and size."""
    buckets = nodes.select("digest", F.explode("bands").alias("bucket"))
    ends = stored(
        buckets.groupBy("bucket").agg(F.min("digest").alias("first"), F.max("digest").alias("last"), F.count(F.lit(1)).alias("size")).where("size > 1"),
        "bucket-ends",
    )
    # All of a heavy bucket would be dealt to one task; heavy ones are few, whatever the corpus, and go to all tasks instead.
    heavy = F.col("size") > (ends.agg(F.sum("size")).first()[0] or 0) // HEAVY
    few = F.broadcast(ends.where(heavy))
    others = buckets.join(few.select("bucket"), "bucket", "left_anti")
    return stored(buckets.join(few, "bucket").unionByName(others.join(ends.where(~heavy), "bucket")), "shared-buckets")


def large_buckets(shared: DataFrame) -> DataFrame:
    """The members (bucket, digest) of buckets in which not everyone has met first and last."""
    return shared.where("size > 3").select("bucket", "digest")


def candidates(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs of nodes that may be near copies: a, b, likeness (estimated).

    These are all pairs of small buckets, and those of large ones whose sketches are alike enough.
    """
    marks = nodes.select("digest", F.col("marks").alias("value"))
    to_ends = stored(likeness(pairs_with(shared, "first", "last"), marks, same_marks), "sketched-pairs")
    # In buckets of up to three, the ends have met everyone.
    central = (
        to_ends.select(F.explode(F.array("a", "b")).alias("digest"), "likeness").groupBy("digest").agg(F.avg("likeness").alias("central"))
    )
    large = large_buckets(shared)
    hubs = large.join(central, "digest").groupBy("bucket").agg(F.max(F.struct("central", "digest"))["digest"].alias("hub"))
    to_hubs = pairs_with(spread_join(large, hubs, ["bucket"], "digest"), "hub").join(to_ends, ["a", "b"], "left_anti")
    alike = F.col("likeness") >= LIKENESS - MARGIN
    in_small = pairs_with(shared.where("size <= 3"), "first", "last")
    return to_ends.unionByName(likeness(to_hubs, marks, same_marks)).where(alike).unionByName(
        to_ends.where(~alike).join(in_small, ["a", "b"], "left_semi")
    )


def with_links(roots: DataFrame, more: DataFrame) -> DataFrame:
    """The components (node, root) once the stored links `more` have joined some of them."""
    if more.isEmpty():
        return roots
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more.select("a", "b")))


def digest() -> Column:
    """The MD5 of a row's text, which stands for the text from then on; a NULL text counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of each document: doc_id, group_id, group_size, digest.

    `group_id` is the smallest doc_id of the group, and `digest` stands for the
    document's text.  A document without copies is a group of its own.  Texts
    without words, NULL ones among them, are grouped only if equal.  Repeated
    rows give a row each and count as copies; other columns of `docs` are
    ignored.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest().alias("digest"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketched = stored(own.mapInArrow(sketch_documents, f"doc_id {kind}, digest binary, bands array<long>, marks binary"), "sketches")
    nodes = stored(
        sketched.where("bands is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("marks").alias("marks")),
        "distinct-texts",
    )
    shared = shared_buckets(nodes)
    large = large_buckets(shared)
    pairs = stored(candidates(nodes, shared), "candidate-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("digest")).unionByName(large.select("digest")).distinct()
    chosen = nodes.join(involved, "digest").select(F.col("doc_id").alias("its_id"), F.col("digest").alias("its_digest"))
    # Some texts occur only in rows without doc_id.
    texts = own.join(chosen, (F.col("digest") == F.col("its_digest")) & F.col("doc_id").eqNullSafe(F.col("its_id"))).select("text", "digest")
    sets = stored(texts.mapInArrow(run_sets, "digest binary, value binary").dropDuplicates(["digest"]), "run-sets")

    def verified(some: DataFrame) -> DataFrame:
        return stored(likeness(some.select("a", "b"), sets, jaccard).where(F.col("likeness") >= LIKENESS), "near-copies")

    each_way = pairs.select(F.explode(F.array(F.struct("a", F.col("b").alias("other")), F.struct(F.col("b").alias("a"), F.col("a").alias("other")))).alias("p"), "likeness")
    best = each_way.groupBy("p.a").agg(F.max(F.struct("likeness", "p.other"))["other"].alias("b"))
    links = verified(best.select(ordered(F.col("a"), F.col("b")).alias("p")).select("p.a", "p.b").distinct())
    roots = components(links)

    def root(node: str) -> DataFrame:
        return roots.select(F.col("node").alias(node), F.col("root").alias(f"root_{node}"))

    apart = (
        pairs.join(links, ["a", "b"], "left_anti")
        .join(root("a"), "a", "left")
        .join(root("b"), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    )
    roots = with_links(roots, verified(apart))
    roots = with_links(roots, stored(links_left(large, roots, sets), "links-left"))
    grouped = stored(
        sketched.select("doc_id", "digest")
        .join(roots.withColumnRenamed("node", "digest"), "digest", "left")
        .select("doc_id", "digest", F.coalesce("root", "digest").alias("root")),
        "grouped",
    )
    # Stored, so that Spark deals both sides of the join anew and can split the rows of a very large group.
    groups = stored(grouped.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    return grouped.join(groups, "root").select("doc_id", "group_id", "group_size", "digest")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all columns, without near copies: of each group the smallest doc_id stays.

    A row without doc_id goes if its group has one with.  Of rows repeated with
    doc_id and text, one stays.
    """
    groups = stored(near_copies(docs), "groups")
    gone = groups.where(~F.col("doc_id").eqNullSafe(F.col("group_id"))).select(F.col("doc_id").alias("gone_id"), "digest").distinct()
    known = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", digest().alias("digest"))
    same = (known["digest"] == gone["digest"]) & known["doc_id"].eqNullSafe(gone["gone_id"])
    left = known.join(gone, same, "left_anti")
    staying = groups.where(F.col("doc_id").eqNullSafe(F.col("group_id")))
    if not staying.groupBy("doc_id", "digest").count().where("count > 1").isEmpty():
        left = left.dropDuplicates(["doc_id", "digest"])
    return left.select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents of a corpus folder."""
    return near_copies(read_table(spark, root, "documents"))

"""Find personal data in texts: by form, and by the words around it.

Four kinds are known by their form: e-mail addresses, IP addresses, payment
cards and international phone numbers.  These are the seeds.  The words next to
them become patterns ("call _", "my number is _"), and Spark scores patterns and
identifiers against each other in turns: a pattern is as good as the share of
identifiers in it that are known to be of one kind, and an identifier without
the usual form is as likely of that kind as its patterns say.  Those that reach
a high score are reported too, wherever they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read_table, spread_join, stored, text_slices

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An address can only begin where a number does.
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Wider forms, which count only if their surroundings speak for a kind.
NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
SPELT_ADDRESS = re.compile(r"(?<![\w.+-])[\w.+-]+ ?(?:[(\[]at[)\]]| at ) ?[\w-]+(?: ?(?:\.|[(\[]dot[)\]]| dot ) ?[\w-]+)+")
IP6_ADDRESS = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![0-9A-Za-z:])")

NEAR = 80  # characters on either side in which to look for the next words

SPANS = "array<struct<start: int, kind: int, end: int>>"
MENTIONS = "array<struct<start: int, end: int, seed: int, possible: int, value: string, patterns: array<string>>>"


def luhn(digits: str) -> bool:
    """True if the number's last digit is the right check digit."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address, found from its @."""
    free = 0  # where the next address may begin
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def by_form(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all personal data that its form gives away, in this order.

    Data of one kind never overlap; those of different kinds may.
    """
    found = [(s, EMAIL, e) for s, e in email_addresses(text)]
    if re.search("[0-9]", text):
        found += [(m.start(), IP, m.end()) for m in IP_ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD_NUMBER.finditer(text):
            digits = digits_of(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), CARD, m.end()))
        found += [(m.start(), PHONE, m.end()) for m in PHONE_NUMBER.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def by_wider_form(text: str) -> Iterator[tuple[int, int, int]]:
    """Start and end of what may be personal data, and the kinds that it may be, as bits."""
    if re.search("[0-9]", text):
        for m in NUMBER.finditer(text):
            n = len(digits_of(m[0]))
            possible = (n <= 15) << PHONE | (12 <= n <= 19) << CARD
            if possible:
                yield m.start(), m.end(), possible
    if text.count(":") > 2:
        yield from ((m.start(), m.end(), 1 << IP) for m in IP6_ADDRESS.finditer(text))
    if any(sign in text for sign in (" dot ", "(at)", "[at]")):
        yield from ((m.start(), m.end(), 1 << EMAIL) for m in SPELT_ADDRESS.finditer(text))


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The next two words before a place, the next two after it, and the next on both sides; '_' stands for the place."""
    before = text[max(0, start - NEAR) : start].lower().split()[-2:]
    after = text[end : end + NEAR].lower().split()[:2]
    sides = [(before, []), (before[-1:], after[:1]), ([], after)]
    return [" ".join([*b, "_", *a]) for b, a in sides if len(b) + len(a) == 2]


def mentions(text: str, known: list[tuple[int, int, int]]) -> Iterator[dict]:
    """All that is or may be personal data, with the patterns that it stands in.

    `value` is the same for different spellings of one number or address.
    """
    places = [(start, end, kind, 0) for start, kind, end in known]
    # What overlaps known data is no news.
    taken = sorted((start, end) for start, _, end in known)
    at = 0
    for start, end, possible in sorted(by_wider_form(text)):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            places.append((start, end, -1, possible))
    for start, end, kind, possible in places:
        value = text[start:end].lower()
        numeric = kind in (CARD, PHONE) or possible & (1 << CARD | 1 << PHONE)
        yield {
            "start": start,
            "end": end,
            "seed": kind,
            "possible": possible,
            "value": digits_of(value) if numeric else value,
            "patterns": patterns_around(text, start, end),
        }


def scanned(docs: DataFrame) -> DataFrame:
    """Per document doc_id, text_key (a hash of its text), spans (data known by form) and mentions."""

    def scan(batches):
        for part, texts in text_slices(batches):
            spans = [by_form(text) for text in texts]
            around = [list(mentions(text, known)) for text, known in zip(texts, spans)]
            place = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
            mention = [("start", pa.int32()), ("end", pa.int32()), ("seed", pa.int32()), ("possible", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array([[{"start": s, "kind": k, "end": e} for s, k, e in known] for known in spans], pa.list_(pa.struct(place))),
                    pa.array(around, pa.list_(pa.struct(mention))),
                ],
                ["doc_id", "text_key", "spans", "mentions"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        scan, f"doc_id {kind}, text_key bigint, spans {SPANS}, mentions {MENTIONS}"
    )


def pattern_scores(edges: DataFrame, scores: DataFrame, doubt: float, least: float) -> DataFrame:
    """Patterns that speak for a kind: pattern, kind, trust.

    `trust` is the sum of the scores of a pattern's identifiers for the kind,
    divided by the number of all its identifiers plus `doubt`; only those of
    `least` or more are returned.
    """
    known = spread_join(edges, scores, ["value"], "pattern", "left")
    sums = known.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(name) for k, name in enumerate(KINDS)],
    )
    each = F.array(*[F.struct(F.lit(k).alias("kind"), (F.col(name) / (F.col("n") + doubt)).alias("trust")) for k, name in enumerate(KINDS)])
    return sums.select("pattern", F.explode(F.filter(each, lambda s: s["trust"] >= least)).alias("s")).select("pattern", "s.*")


def value_scores(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """What the patterns say of values without a usual form: value, kind, score.

    The score is the chance that not all of the value's patterns are wrong.
    Each value gets the kind with the highest score.
    """
    trusted = spread_join(edges.where("possible > 0"), patterns, ["pattern"], "value")
    fitting = trusted.where(F.expr("(possible & shiftleft(1, kind)) != 0"))
    chance = 1 - F.exp(F.sum(F.log1p(-F.col("trust"))))
    by_kind = fitting.groupBy("value", "kind").agg(chance.alias("score"))
    return by_kind.groupBy("value").agg(F.max(F.struct("score", -F.col("kind"))).alias("best")).select(
        "value", (-F.col("best.col2")).alias("kind"), "best.score"
    )


def discovered(found: DataFrame, turns: int = 3, doubt: float = 2.0, least: float = 0.8, accepted: float = 0.9) -> DataFrame:
    """Values that are personal data by their surroundings, or as a known one in another spelling: value, kind.

    `found` has the columns value, seed, possible and pattern.
    """
    edges = stored(
        found.groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.max("possible").alias("possible")), "patterns-of-values"
    )
    seeds = edges.where("seed >= 0").groupBy("value").agg(F.max("seed").alias("kind")).withColumn("score", F.lit(1.0))
    scores = seeds = stored(seeds, "seeds")
    for _ in range(turns):
        others = edges.join(seeds, "value", "left_anti")
        learned = value_scores(others, pattern_scores(edges, scores, doubt, least))
        scores = stored(seeds.unionByName(learned), "value-scores")
    return scores.where(F.col("score") >= accepted).select("value", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each whole text: doc_id, known, spans.

    Both columns list start, kind (a place in `KINDS`) and end of each find, by
    start, then kind; positions count characters.  `known` has the finds by
    form, `spans` also those by their surroundings.  NULL and empty texts have
    none.  Repeated rows give a row each; other columns are never read.
    """
    texts = stored(scanned(docs), "scanned-texts")
    each = texts.select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*")
    values = discovered(each.select("value", "seed", "possible", F.explode("patterns").alias("pattern")))
    news = spread_join(each.where("possible > 0"), values, ["value"], "text_key").where(F.expr("(possible & shiftleft(1, kind)) != 0"))
    added = news.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", "kind", "end")).alias("added")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    spans = F.sort_array(F.concat("spans", F.coalesce("added", F.array().cast(SPANS))))
    return texts.select("doc_id", "text_key", "spans").join(added, same, "left").select("doc_id", F.col("spans").alias("known"), spans.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def number_of(spans: str, kind: int) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document of a corpus folder.

    Columns doc_id, a count per kind and a digest of what its form gives away,
    and `spans`, all that was found.
    """
    found = personal_data(read_table(spark, root, "documents"))
    counts = [number_of("known", kind).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""Allow or block pages by their URL.

Explicit rules decide where one fits.  For all other URLs, gradient-boosted
trees generalise from the URLs that rules have decided, by what can be read off
a URL: lengths, depth, digits, entropy, parameters, and how often URLs of the
same top-level domain were blocked.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read_table, stored

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "subdomains", "digit_ratio", "hyphens", "parameters",
    "entropy", "suffix_blocked", "suffix_seen",
]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and for paths that start with the rule's."""

    place: str  # host and path, like "example.com/en/"
    verdict: str  # "allow" or "block"

    def fits(self) -> Column:
        host, _, path = self.place.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")


SITE_RULES = [
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
]


def parsed(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, url, host, path, and the longest rule that fits with its verdict (NULL if none does)."""
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id",
        url.alias("url"),
        F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    longest_first = sorted(rules, key=lambda r: (-len(r.place), r.place))
    found = F.coalesce(
        *[F.when(r.fits(), F.struct(F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("ruled"))) for r in longest_first],
        F.lit(None).cast("struct<rule: string, ruled: string>"),
    )
    return rows.withColumn("found", found).select("page_id", "url", "host", "path", "found.rule", "found.ruled")


def lexical(rows: DataFrame) -> DataFrame:
    """Add what can be read off each URL by itself, and `suffix`, its top-level domain."""

    def count(column: str, characters: str) -> Column:
        return F.length(column) - F.length(F.translate(column, characters, ""))

    letters = F.filter(F.split("url", ""), lambda c: c != "")
    shares = F.transform(
        F.array_distinct(letters), lambda c: (F.length("url") - F.length(F.replace("url", c, F.lit("")))) / F.length("url")
    )
    return rows.select(
        "*",
        F.length("url").alias("url_length"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        count("path", "/").alias("depth"),
        count("host", ".").alias("subdomains"),
        (count("url", string.digits) / F.greatest(F.length("url"), F.lit(1))).alias("digit_ratio"),
        count("host", "-").alias("hyphens"),
        count("url", "=").alias("parameters"),
        F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)).alias("entropy"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def with_suffixes(rows: DataFrame, suffixes: dict[str, tuple[float, float]]) -> DataFrame:
    """Add how many of a suffix's known URLs were blocked and, as a logarithm, how many are known."""
    known = F.create_map(*[x for s, (share, seen) in suffixes.items() for x in (F.lit(s), F.array(F.lit(share), F.lit(seen)))])
    own = F.coalesce(known[F.col("suffix")], F.array(F.lit(0.5), F.lit(0.0)))
    return rows.withColumn("own", own).select("*", F.get("own", F.lit(0)).alias("suffix_blocked"), F.get("own", F.lit(1)).alias("suffix_seen"))


#: What to count for each suffix, in either half of the known URLs.
COUNTED = {f"{name}_{half}": f"half = {half} and label {test}" for half in (0, 1) for name, test in (("blocked", "= 1"), ("seen", ">= 0"))}


def known_suffixes(counts: list, *halves: int) -> dict[str, tuple[float, float]]:
    """The share of blocked URLs and the logarithm of their number, by suffix, in the given halves.

    Five URLs of either verdict are added to each suffix, so that rare ones say little.
    """
    found = {}
    for row in counts:
        blocked, seen = (sum(row[f"{name}_{half}"] for half in halves) for name in ("blocked", "seen"))
        found[row["suffix"]] = ((blocked + 5) / (seen + 10), math.log1p(seen))
    return found


def judged(pages: DataFrame, rules: list[Rule], sample: int = 50_000, suffixes: int = 500, trees: int = 10) -> DataFrame:
    """A verdict for each URL: page_id, host, path, rule, verdict, block_score.

    The trees learn from about `sample` URLs that a rule decides, chosen by a
    hash, and from the `suffixes` commonest top-level domains among them.
    `block_score` is their probability for "block"; it decides where no rule
    fits.  If the rules decide no URL, or all alike, the others get that verdict
    ("allow" if there is none).  A NULL URL, or one without "://", has an empty
    host and path.  Repeated rows give a row each; other columns are ignored.
    """
    rows = parsed(pages, rules)
    blocked = (F.col("ruled") == "block").cast("double")
    seen = rows.agg(F.count("ruled").alias("n"), F.sum(blocked).alias("blocked")).first()
    output = ["page_id", "host", "path", "rule"]
    if not seen["n"] or seen["blocked"] in (0, seen["n"]):
        score = F.lit(1.0 if seen["n"] and seen["blocked"] else 0.0)
        return rows.select(*output, F.coalesce("ruled", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score"))
    usual = seen["blocked"] / seen["n"]
    weight = F.when(F.col("ruled") == "block", 0.5 / usual).otherwise(0.5 / (1 - usual))  # both verdicts weigh the same
    chance = F.pmod(F.xxhash64("url", "page_id"), F.lit(1_000_000))
    some = rows.where(F.col("ruled").isNotNull() & (chance < 1_000_000 * sample // seen["n"] + 1))
    # Stored, since each step of the trees reads it again.
    chosen = stored(lexical(some.withColumns({"label": blocked, "weight": weight, "half": F.pmod(F.xxhash64("url"), F.lit(2))})), "judged-urls")
    common = chosen.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.expr(test)).alias(name) for name, test in COUNTED.items()]
    ).orderBy(F.desc("n"), "suffix").limit(suffixes).collect()
    # What is known of a suffix to train on one half of the URLs comes from the other half, as for URLs that nobody judged.
    halves = [with_suffixes(chosen.where(f"half = {half}"), known_suffixes(common, 1 - half)) for half in (0, 1)]
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, weightCol="weight", seed=7)
    examples = stored(halves[0].unionByName(halves[1]).select("label", "weight", *FEATURES), "url-features")
    model = learner.fit(vectors.transform(examples).select("label", "weight", "features"))
    known = known_suffixes(common, 0, 1)
    scored = model.transform(vectors.transform(with_suffixes(lexical(rows), known)))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(*output, "ruled", score.alias("block_score")).select(
        *output, F.coalesce("ruled", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_score"
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for the URL of every page of a corpus folder."""
    return judged(read_table(spark, root, "pages"), SITE_RULES)

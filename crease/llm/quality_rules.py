"""Judge documents by rules that are evaluated once and kept as a ledger.

The ledger holds, for each document, its measurements and one bit for each
rule that it fails.  A policy is a named, versioned set of rules: applying one,
or asking what each of its rules removes, only compares bits and never reads a
text again.

A word is a run of characters other than white space (blank, tab to carriage
return).  Everything here is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5

#: Rules in bit order: a new rule goes to the end, so that stored ledgers keep their meaning.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 10,
    "repeated_passages": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "mostly_upper_case": lambda: 2 * F.col("n_upper") > F.col("word_chars"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "repeated_words": lambda: 10 * F.col("n_stutters") > F.col("n_words"),
    "unusual_word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
}
#: Policies by name and version.
POLICIES = {
    "base-1": ["too_few_words", "repeated_passages"],
    "prose-1": list(RULES),
}


def mask(rules: list[str]) -> int:
    """The rules' bits."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in rules)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once for each row, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of five words that occurs at least twice in the text.

    Windows are sorted by their hash, so that equal ones are neighbours, and
    those found once are dropped.  Each window left, in text order, adds the
    words up to the next one, five at most.
    """
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
        lambda i: F.struct(F.xxhash64(F.slice(words, i, WINDOW)).alias("hash"), i.alias("at")),
    )

    def repeats(by_hash: Column) -> Column:
        def alike(i: Column) -> Column:
            return F.get(by_hash, i)["hash"]

        return F.filter(
            F.transform(
                by_hash,
                lambda w, i: F.when((alike(i - 1) == w["hash"]) | (alike(i + 1) == w["hash"]), w["at"]),
            ),
            lambda at: at.isNotNull(),
        )

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return F.when(
        F.size(words) > WINDOW,
        bound(F.sort_array(windows), lambda w: bound(F.sort_array(repeats(w)), covered)),
    ).otherwise(F.lit(0))


def measured(docs: DataFrame, *carried: str) -> DataFrame:
    """Per document, its measurements: doc_id and the long columns that the rules use.

    A NULL text has no words.  Repeated rows give a row each; other columns of
    `docs` are ignored, unless `carried` names them.
    """
    text = F.coalesce("text", F.lit(""))

    def removed(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        stutters = F.transform(w, lambda x, i: (F.get(w, i - 1) == x).cast("int"))
        return F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
            F.aggregate(stutters, F.lit(0), lambda total, s: total + F.coalesce(s, F.lit(0))).alias("n_stutters"),
        )

    found = docs.select(
        "doc_id",
        *carried,
        bound(words, of_words).alias("words"),
        bound(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        removed(r"[#*$%&|<>]+").alias("n_symbols"),
        removed(r"\p{Lu}+").alias("n_upper"),
    )
    counts = {
        "n_words": "words.n_words",
        "word_chars": "words.word_chars",
        "n_symbols": "n_symbols",
        "n_lines": "lines.all",
        "n_dup_lines": F.col("lines.all") - F.col("lines.distinct"),
        "n_repeat_words": "words.n_repeat_words",
        "n_stutters": "words.n_stutters",
        "n_upper": "n_upper",
    }
    return found.select(
        "doc_id", *carried, *[(F.col(c) if isinstance(c, str) else c).cast("long").alias(name) for name, c in counts.items()]
    )


def ledger(docs: DataFrame, *carried: str) -> DataFrame:
    """The documents' measurements and `failures`, a long with a bit for each rule they fail."""
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured(docs, *carried).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))


def fails(policy: str) -> Column:
    """True where a ledger's document fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of `docs`, with all columns, that fail no rule of the policy."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return ledger(whole, "row").where(~fails(policy)).select("row.*")


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy removes from a ledger: one row per rule.

    Columns rule, failed (documents that fail it), failed_alone (those that no
    other rule of the policy removes).
    """
    of_policy = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    by_bits = entries.groupBy(of_policy.alias("failures")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]])
    return (
        by_bits.select("failures", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("failed_alone"),
        )
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of a corpus folder's documents, with the verdicts of the base policy and of the prose policy."""
    return ledger(read_table(spark, root, "documents")).select(
        "*", fails("base-1").alias("base_failed"), (~fails("prose-1")).alias("kept")
    )

"""Phrases, personal data and periodic runs against brute-force versions, on small made-up texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from crease.llm import periodic_runs, personal_data, phrases
from crease.llm.tables import spread_join

SCHEMA = "doc_id long, text string, lang string, chunk string, n long, value string, words int"


def documents(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", 1, "y", 2) for i, t, lang in rows], SCHEMA)


# Phrases


def plain_collocations(rows, least, top):
    counts, lower = collections.defaultdict(collections.Counter), {c: c + 32 for c in range(65, 91)}
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i : i + n])] += 1
    found = set()
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {p: {p[i : i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)} for p in frequent}
        dropped = {q for p, a in frequent.items() for q in parts[p] if 100 * a >= 80 * f[q]}
        scored = []
        for p in frequent.keys() - dropped:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_collocations_equal_counting_every_phrase(spark, seed):
    chance = random.Random(seed)
    words = ["A", "b", "c d", "é", "Éa", "x", "y-z", "word", " ", "w1", "w2", "w3"]
    rows = []
    for i in range(150):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", " ;"]) for _ in range(chance.randint(0, 60)))
        rows.append((i, text, chance.choice(["aa", "bb", None])))
    rows += [rows[0]] * 40 + [(900, None, "aa"), (901, "", None), (902, "...", "cc"), (None, "A b", "aa"), (903, "w1 " * 3000, "dd")]
    found = phrases.collocations(documents(spark, rows), least=5, top=40).collect()
    assert {tuple(r) for r in found} == plain_collocations(rows, 5, 40)
    assert len(found) > 60


def test_copies_of_a_lookup_are_not_broadcast(spark, scratch):
    spark.range(7).toDF("key").write.parquet(f"{scratch}/lookup")
    joined = spread_join(spark.range(100).selectExpr("id", "id % 7 AS key"), spark.read.parquet(f"{scratch}/lookup"), ["key"], "id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 100


def test_no_documents_no_collocations(spark):
    assert phrases.collocations(documents(spark, [])).isEmpty()


def test_chunks_share_passages_and_hold_each_word_once():
    chance = random.Random(3)
    passage = " ".join(f"w{chance.randrange(500)}" for _ in range(200))
    one, other = (phrases.chunks(f"{start} {passage} end") for start in ("some words first", "another beginning of it"))
    assert len(set(one) & set(other)) >= len(one) - 3


# Personal data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) < 256 for part in found.split("."))
    if kind == "card":
        check = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and check % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_forms_equal_plain_patterns():
    chance = random.Random(4)
    # Made-up pieces of addresses and numbers; 4000 0000 0000 0002 passes the check of card numbers.
    parts = ["a@b.c", "@", ".", "x", " ", "-", "+", "1", "255", "256", "10.0.0.1", "4000 0000 0000 0002", "(", ")", "+1 (000) 555-0100", "é", "%", "0"]
    for _ in range(20000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 12)))
        wanted = [
            (m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if valid(kind, m[0])
        ]
        assert personal_data.by_form(text) == sorted(wanted), text


def test_very_long_texts_take_linear_time():
    for text in ("a" * 500_000, "0" * 500_000, "a@" * 200_000, "+" + "1." * 200_000, "1 " * 200_000, ":" * 300_000):
        list(personal_data.mentions(text, personal_data.by_form(text)))


def test_surroundings_reveal_unusual_forms(spark):
    # Made-up numbers.  Twenty international ones teach what "call me on _ today" holds.
    rows = [(i, f"Please call me on +1 (555) 010-{1000 + i} today or never, ref 77{i:02}88{i:02}99", "aa") for i in range(20)]
    rows += [
        (100, "Please call me on 0555 77 66 55 today or else", "aa"),
        (101, "The parcel 0555 99 66 55 was lost", "aa"),
        (102, "It was +1 (555) 010-1003, that is 15550101003 in short", "aa"),
        (103, None, "aa"),
        (None, "", None),
        (100, "Please call me on 0555 77 66 55 today or else", "aa"),
    ]
    found = personal_data.personal_data(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    spans = collections.defaultdict(list)
    for r in found:
        assert set(r["known"]) <= set(r["spans"])
        spans[r["doc_id"]].append([(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]])
    assert spans[100] == [[("phone", 18, 31)]] * 2
    assert spans[101] == [[]] and spans[103] == [[]] and spans[None] == [[]]
    assert spans[102] == [[("phone", 7, 24), ("phone", 34, 45)]]
    assert all(len(spans[i][0]) == 1 for i in range(20))


def test_counts_are_by_kind(spark, scratch):
    # Made-up addresses and numbers; 4111 1111 1111 1111 is a well-known test number.
    rows = [(1, "ann@example.org and bob@example.org, 10.0.0.1", None), (2, "4111 1111 1111 1111 or +99 555 0100 22", None), (3, None, None)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = personal_data.document_personal_data(spark, scratch).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 1, 0, 0), (2, 0, 0, 1, 1), (3, 0, 0, 0, 0)]


def test_no_documents_no_personal_data(spark):
    assert personal_data.personal_data(documents(spark, [])).isEmpty()


# Periodic runs


def plain_runs(words):
    """All runs of three turns or more, by trying every period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            smaller = any(all(words[x] == words[x + q] for x in range(i, i + length - q)) for q in range(1, period))
            if length >= 3 * period and not smaller:
                found.append((i, length, period))
            i = max(end, i + 1)
    return sorted(found)


def test_runs_equal_trying_every_period():
    chance = random.Random(5)
    for _ in range(3000):
        words = [chance.randrange(chance.choice([1, 2, 3])) for _ in range(chance.randint(1, 30))]
        turn = words[: chance.randint(1, 9)]
        words = words[: chance.randint(0, 9)] + turn * chance.randint(1, 6) + words[: chance.randint(0, 9)]
        wanted = plain_runs(words)
        assert sorted(periodic_runs.all_runs(np.array(words))) == wanted
        assert periodic_runs.long_runs([b"%d" % w for w in words]) == [r for r in wanted if r[1] >= 24]


def test_run_report(spark):
    turn = "one two three four five six seven eight"
    rows = [
        (1, f"start {turn} {turn}\t{turn}\n{turn} one two end", None),
        (2, "ha " * 30 + "but " + "ho " * 60, None),
        (3, f"{turn} {turn} and no more", None),
        (4, None, None),
        (None, "", None),
        (2, "ha " * 30 + "but " + "ho " * 60, None),
        (5, "a b " * 100_000, None),
    ]
    found = collections.defaultdict(list)
    for r in periodic_runs.run_report(documents(spark, rows)).collect():
        found[r["doc_id"]].append(tuple(r)[1:6])
    assert found[1] == [(1, 1, 34, 8, 4250)]
    assert found[2] == [(2, 31, 60, 1, 60000)] * 2
    assert found[3] == found[4] == found[None] == [(0, None, None, None, None)]
    assert found[5] == [(1, 0, 200_000, 2, 100_000_000)]
    kept = {r["doc_id"]: r["collapsed"] for r in periodic_runs.periodic_runs(documents(spark, rows)).collect()}
    assert kept[1] == f"start {turn} end"
    assert kept[2] == "ha but ho" and kept[4] == kept[None] == "" and kept[5] == "a b"


def test_no_documents_no_runs(spark):
    assert periodic_runs.run_report(documents(spark, [])).isEmpty()

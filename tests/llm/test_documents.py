"""Judging, fingerprinting and grouping documents, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crease.llm import fingerprints, language_id, license_scan, near_duplicates, quality_rules, toxicity, url_filter
from crease.llm.components import components
from crease.llm.shingles import shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Invented vocabularies for the tests, not real languages.
VOWELS = {"aa": "aeio", "bb": "uyöä"}


def invented(chance, lang, words):
    def word():
        return "".join(chance.choice("bdgklmnprst") + chance.choice(VOWELS[lang]) for _ in range(chance.randint(1, 4)))

    return " ".join(word() for _ in range(words)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """120 texts in two invented languages, near and exact copies, odd rows."""
    chance = random.Random(1)
    rows = [(i, invented(chance, "ab"[i % 2] * 2, 120), "ab"[i % 2] * 2) for i in range(120)]
    for i in range(30):  # one word of 120 changed, three times over
        words = rows[0][1].split()
        words[3 * i + 1] = "changed"
        rows.append((200 + i, " ".join(words), "aa"))
    rows += [(300 + i, rows[5][1], "bb") for i in range(20)]
    rows += [(400, None, "aa"), (401, "", None), (402, "1234 %%%", None), (7, rows[7][1], "bb"), (None, rows[8][1], "aa")]
    return spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows], SCHEMA)


def test_languages(corpus):
    model = language_id.fit(*language_id.training_sample(corpus))
    truth = {r.doc_id: r.lang for r in corpus.collect()}
    found = language_id.identified(corpus, model).collect()
    assert len(found) == corpus.count()
    for r in found:
        assert 0 <= r.score <= 1
        assert r.lang_pred == ("und" if r.doc_id in (400, 401, 402) else truth[r.doc_id])
    assert {r.lang_pred for r in language_id.identified(corpus, None).collect()} == {"und"}


def plain_ngrams(text, known):
    """The n-grams of a text between one blank and two, as words of letters; '_' is anything that is no letter."""
    letters = "".join(c.lower() if c.lower() in known else "_" for c in f" {text}  ")
    return {letters[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 1)}


def test_ngrams_equal_those_found_letter_by_letter():
    texts = ["Aa bä", "", "x", "ba-ab", "ÄB a"]
    ngrams = language_id.NGrams.of(["bä abba", "Ab"])
    landmarks = plain_ngrams("bä abba", "abä") | plain_ngrams("Ab", "abä")
    presence = ngrams.presence(texts)
    assert ngrams.size == len(landmarks)
    for text, row in zip(texts, presence):
        assert row.sum() == len(plain_ngrams(text, "abä") & landmarks)


def test_many_letters_stay_apart():
    letters = [chr(0x4E00 + i) for i in range(300)]
    ngrams = language_id.NGrams.of(["".join(letters)])
    assert ngrams.tables[2] is None  # too many codes to list
    assert ngrams.presence([letters[0]]).sum() == 3  # a blank, the letter, and both
    assert (ngrams.presence(letters[:5])[:, None] != ngrams.presence(letters[:5])[None]).any(axis=2).sum() == 20


def test_a_text_is_judged_by_itself():
    chance = random.Random(2)
    texts = [invented(chance, "ab"[i % 2] * 2, 30) for i in range(80)]
    model = language_id.fit(texts, ["ab"[i % 2] * 2 for i in range(80)])
    short = [t[: chance.randint(0, 12)] for t in texts]
    names, scores = language_id.predictions(model, short)
    for order in (range(80), reversed(range(80))):
        for i in order:
            assert language_id.predictions(model, [short[i]]) == ([names[i]], [scores[i]])


def test_texts_stay_if_no_language_can_be_learned(spark, corpus, scratch):
    unlabelled = corpus.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, scratch)
    assert kept.count() == corpus.count() - 3
    assert kept.where("doc_id in (400, 401, 402)").isEmpty()


def test_toxicity_finds_documents_and_sentences(spark, corpus):
    texts = {r.doc_id: r.text for r in corpus.where("doc_id < 120").collect()}
    # "vexword" is made up; it marks the documents labelled toxic.
    docs = [(i, f"{t} Some vexword{'s' * (i % 2)} here. {t}" if i % 3 == 0 else t) for i, t in texts.items()]
    table = spark.createDataFrame(docs + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in docs] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity.scored(table, toxicity.fit(*toxicity.training_sample(table, labels)), sentences=True).collect()
    for r in found:
        assert r.predicted == int(r.doc_id < 500 and r.doc_id % 3 == 0)
        if r.predicted:
            assert "vexword" in max(r.sentences, key=lambda s: s.probability).sentence
    assert {r.score for r in toxicity.scored(table, toxicity.fit([], [])).collect()} == {0.0}


def test_urls(spark):
    rows = [
        ("http://A.Example.com/en/1?x=1", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/1#top", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://x.com/", "x.com", "/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/fr/2", "a.net", "/fr/2", "net/fr/", "block"),
    ]
    table = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)] + [(8, None), (9, "no scheme"), (10, "http://x.com")], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judged(table, url_filter.SITE_RULES).collect()}
    assert [tuple(found[i])[1:5] for i in range(len(rows))] == [r[1:] for r in rows]
    assert found[8].host == found[9].path == "" and found[8].rule is None and found[10].rule is None
    assert {r.verdict for r in found.values()} == {"allow", "block"}
    assert {r.verdict for r in url_filter.judged(table, []).collect()} == {"allow"}
    assert url_filter.judged(table.where("page_id < 0"), url_filter.SITE_RULES).isEmpty()


def test_undecided_urls_of_a_mixed_suffix_follow_their_form(spark):
    """Rules block long paths with many digits and allow short ones, under one suffix and under columns with clashing names."""
    chance = random.Random(4)
    rules = [url_filter.Rule("bad.org/", "block"), url_filter.Rule("good.org/", "allow")]

    def url(host, bad):
        return f"http://{host}/" + "/".join(str(chance.randrange(10**9)) if bad else "about" for _ in range(chance.randint(3, 6) if bad else 1))

    rows = [(i, url("bad.org" if i % 2 else "good.org", i % 2), "x", 1.0) for i in range(400)]
    rows += [(1000 + i, url(f"site{i}.org", i % 2), None, None) for i in range(100)]
    found = url_filter.judged(spark.createDataFrame(rows, "page_id long, url string, suffix string, label double"), rules)
    right = [r.verdict == ("block" if r.page_id % 2 else "allow") for r in found.where("rule is null").collect()]
    assert len(right) == 100 and sum(right) >= 95


def measured_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measurements(spark, corpus):
    chance = random.Random(2)
    texts = ["".join(chance.choice("ab \n\t#é\xa0") for _ in range(chance.randint(0, 120))) for _ in range(200)] + ["a b c d e " * 50, None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    entries = quality_rules.ledger(table)
    for r in entries.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured_by_hand(texts[r.doc_id] or "")
    by_rule = {r.rule: r for r in quality_rules.ablation(entries, "base-1").collect()}
    assert by_rule["too_few_words"].failed == entries.where("n_words < 10").count()
    assert quality_rules.passing(corpus, "prose-1").columns == corpus.columns


def test_licenses(spark):
    # Made-up lines around real notices.
    table = spark.createDataFrame(
        [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "Nothing here.\nAnother line."), (3, None), (4, "Licensed under CC BY-NC 4.0.")],
        "doc_id long, text string",
    )
    found = {r.doc_id: r for r in license_scan.scanned(table, license_scan.fit(license_scan.training_lines(table))).collect()}
    assert {i: r.families for i, r in found.items()} == {1: ["MIT"], 2: [], 3: [], 4: ["Creative Commons"]}
    assert found[1].notices[0].paragraph == 1


def test_the_classifier_names_the_family():
    """Notices with every ninth word missing are named rightly; those of no family stay unknown."""
    model = license_scan.fit(["Some text.", "More.", "The table by the window is free."])
    for family, notices in [*license_scan.NOTICES.items(), (license_scan.UNKNOWN, license_scan.OTHER_NOTICES)]:
        for notice in notices:
            for gap in (9, 4):
                words = [w for i, w in enumerate(notice.split()) if (i + 1) % gap or len(notice.split()) < 9]
                found = model.notice(" ".join(words))
                assert found and found[0] in {family, license_scan.UNKNOWN}, notice
                assert found[0] == family or gap == 4 or family == license_scan.UNKNOWN, notice


# Made up for the test, around the usual wording of real notices.
@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("Some text.\nAll rights reserved.\nMore.", [(1, "Reserved rights")]),
        ("Released under the Zlib License.", [(0, "unknown")]),
        ("Released under the MIT License\nLicensed under CC BY 4.0", [(0, "MIT"), (1, "Creative Commons")]),
        ("She forgot her fishing licence at home.", []),
        (
            "import os\n\n# This program is free software: you can redistribute it and/or modify\n"
            "# it under the terms of the GNU General Public License as published by\n"
            "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n",
            [(2, "GPL")],
        ),
        (
            " * Redistribution and use in source\n * and binary forms, with or without\n * modification, are permitted\n"
            " * provided that the following\n * conditions are met:\n",
            [(0, "BSD")],
        ),
    ],
)
def test_notices_of_any_family_and_over_several_lines(text, want):
    model = license_scan.fit(["Some text.", "More.", "The table by the window is free."])
    assert [(n["paragraph"], n["family"]) for n in model.notices(text)] == want


def test_no_sentence_with_a_notice_is_passed_over():
    """Random wording of notices and ordinary text: where a sentence is passed over, none of its parts is a notice."""
    model, chance = license_scan.fit(["Some text.", "More.", "The table by the window is free."]), random.Random(2)
    notices = [n.split() for known in [*license_scan.NOTICES.values(), license_scan.OTHER_NOTICES, license_scan.MENTIONS] for n in known]
    passed_over = 0
    for _ in range(2000):
        parts = []
        for _ in range(chance.randint(1, 4)):
            words = chance.choice(notices)
            start = chance.randrange(len(words))
            parts.append(" ".join([*words[start : start + chance.randint(1, 6)], *["some"] * chance.randint(0, 2)]))
        if not model.may_hold_notice(" ".join(parts)):
            passed_over += 1
            assert model.sentence_notices(list(enumerate(parts))) == []
    assert passed_over > 20


def test_winnowing_keeps_the_rightmost_smallest_hash():
    chance = random.Random(4)
    for _ in range(50):
        text = "".join(chance.choice("ab ") for _ in range(chance.randint(1, 200)))
        points = fingerprints.code_points(text)
        gram = min(6, len(points))
        hashes = [int(fingerprints.run_hashes(points[i : i + gram], gram)[0]) >> fingerprints.PLACE_BITS for i in range(len(points) - gram + 1)]
        window = min(9, len(hashes))
        places = {max(j for j in range(i, i + window) if hashes[j] == min(hashes[i : i + window])) for i in range(len(hashes) - window + 1)}
        assert fingerprints.fingerprint(text, 6, 9).positions.tolist() == sorted(places)


def test_positions_locate_a_shared_passage(spark):
    chance = random.Random(6)
    one, other, passage = (invented(chance, "aa", n) for n in (300, 80, 40))
    long = "ab cd" * 300_000  # beyond one block
    rows = [(1, f"{one} {passage} {other}", "x"), (2, f"{other[:200]} {passage} {one[:90]}", "x"), (3, None, "x"), (4, long, "x"), (None, "", "x"), (4, long, "x")]
    found = fingerprints.fingerprinted(spark.createDataFrame(rows, "doc_id long, text string, prints string")).collect()
    places = {r.doc_id: {p.hash: p.position for p in r.prints} for r in found}
    assert len(found) == len(rows) and places[3] == places[None] == {}
    assert max(places[4].values()) > len(long) - 60
    texts = {i: t for i, t, _ in rows}
    shared = [(places[1][h], places[2][h]) for h in places[1].keys() & places[2].keys()]
    assert all(texts[1][a : a + fingerprints.GRAM] == texts[2][b : b + fingerprints.GRAM] for a, b in shared)
    starts = texts[1].index(passage), texts[2].index(passage)
    within = [(a, b) for a, b in shared if a - starts[0] == b - starts[1] and 0 <= a - starts[0] <= len(passage)]
    assert min(a for a, _ in within) - starts[0] < fingerprints.GRAM + fingerprints.WINDOW


def test_short_edited_texts_stay_more_alike_than_unrelated_ones():
    chance = random.Random(6)
    texts = [invented(chance, "aa", 40)[: chance.randint(40, 170)] for _ in range(200)]
    for text, following in zip(texts, texts[1:]):
        own = fingerprints.fingerprint(text)
        edited = fingerprints.fingerprint(fingerprints.edited(text, following))
        assert own.likeness(edited) > own.likeness(fingerprints.fingerprint(following))


@pytest.mark.parametrize("parts", [1, 5])
def test_fingerprints_follow_the_next_document(corpus, parts):
    import hashlib

    own = {r.doc_id: r.text or "" for r in corpus.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()}
    once = corpus.where("doc_id is not null").dropDuplicates(["doc_id"])
    order = sorted(own, reverse=True)
    found = {r.doc_id: r for r in fingerprints.compared(once, parts).collect()}
    assert found.keys() == own.keys()
    for i, doc in enumerate(order):
        changed = fingerprints.edited(own[doc], own[order[(i + 1) % len(order)]])
        assert found[doc].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert len({found[i].fingerprint for i in range(300, 320)}) == 1
    assert fingerprints.compared(corpus, parts).count() == corpus.count()
    assert fingerprints.compared(corpus.limit(0), parts).collect() == []


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(50, 99), (51, 99)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {i: 0 if i <= 20 else 21 for i in range(41)} | {50: 50, 51: 50, 99: 50}


def test_near_copies_equal_all_pairs(corpus):
    rows = [(r.doc_id, r.text or "") for r in corpus.where("doc_id is not null").collect()]
    runs = [set(shingles(t)[0].tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            alike = rows[i][1] == rows[j][1] or runs[i] | runs[j] and len(runs[i] & runs[j]) / len(runs[i] | runs[j]) >= 0.8
            if alike and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    want = {rows[i][0]: least[group[i]] for i in range(len(rows))}
    found = {r.doc_id: r.group_id for r in near_duplicates.near_copies(corpus).collect() if r.doc_id is not None}
    assert found == want
    kept = near_duplicates.one_of_each(corpus)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_near_copy_without_doc_id_is_grouped(spark):
    words = invented(random.Random(8), "aa", 120).split()
    table = spark.createDataFrame([(1, " ".join(words)), (None, " ".join([*words[:-1], "changed"]))], "doc_id long, text string")
    assert {(r.group_id, r.group_size) for r in near_duplicates.near_copies(table).collect()} == {(1, 2)}
    assert [r.doc_id for r in near_duplicates.one_of_each(table).collect()] == [1]


def test_near_copies_of_texts_that_repeat_a_passage(spark):
    """Of each pair, only one text has a third of its words 50 times over, and a few words differ."""
    chance, rows = random.Random(9), []
    for i in range(60):
        words = invented(chance, "aa", 150).split()
        rows.append((2 * i, " ".join(words)))
        words[70] = words[100] = "changed"
        rows.append((2 * i + 1, " ".join(words[:50] * 50 + words[50:])))
    sets = [{*shingles(text)[0].tolist()} for _, text in rows]
    assert all(0.8 <= len(a & b) / len(a | b) < 0.9 for a, b in zip(sets[::2], sets[1::2]))
    group = {r.doc_id: r.group_id for r in near_duplicates.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(group[i] == group[i + 1] for i in range(0, 120, 2)) >= 59


def test_links_left_equal_all_pairs_of_a_bucket(spark, monkeypatch):
    """Chains of texts that change by one word in twenty: only neighbours in a chain are near copies."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 5)
    sets = {bytes([c, i]): np.arange(1000 * c + i, 1000 * c + i + 20, dtype=np.uint32) for c in range(3) for i in range(0, 24, 2)}
    rows = [(digest, value.tobytes()) for digest, value in sets.items()]
    values = spark.createDataFrame(rows, "digest binary, value binary")
    large = values.selectExpr("explode(array(7L, 8L)) as bucket", "digest")
    # The first half of chain 0 is one group already.
    known = spark.createDataFrame([(bytes([0, i]), bytes([0, 0])) for i in range(0, 12, 2)], "node binary, root binary")
    links = {(bytes(r.a), bytes(r.b)) for r in near_duplicates.links_left(large, known, values).collect()}
    root = {bytes([0, i]): bytes([0, 0]) for i in range(0, 12, 2)}
    want = set()
    for a, x in sets.items():
        for b, y in sets.items():
            both = len(np.intersect1d(x, y))
            pair = root.get(a, a), root.get(b, b)
            if pair[0] < pair[1] and both / (len(x) + len(y) - both) >= 0.8:
                want.add(pair)
    assert links == want and len(want) == 28
    some = list(sets.values())
    expected = [[len(np.intersect1d(x, y)) for y in some[5:]] for x in some[:9]]
    assert near_duplicates.shared_counts(some[:9], some[5:], columns=7).tolist() == expected


def test_stages_on_odd_and_empty_tables(spark, corpus, scratch):
    clashing = corpus.selectExpr("*", "1 as digest", "2 as root", "3 as row", "4 as words", "5 as score")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus.limit(0), scratch).collect() == []
        assert stage(spark, clashing, scratch).count() > 0
    corpus.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert 0 < packed.select("doc_id").distinct().count() <= 120
    assert packed.where("ids is null or length(ids) != 4 * length").isEmpty()

"""Find licence notices in texts and tell which family of licences they name.

Texts are cut into sentences, which may run over several lines, as notices in
source files do.  Groups of neighbouring lines of a sentence are classified by a
logistic regression over their words and pairs of neighbouring words.  It learns
the families from the wording of their usual notices, set among ordinary lines,
a class "unknown" from notices of no family, and ordinary text from the corpus.
Every sentence is judged; where all its wording together can't make a notice, its
lines aren't tried one by one.
How sure it must be is set on lines kept back from training.  The regression
names a notice's family.  This holds if it is surer than it is of notices of no
family, and if the notice shares enough wording with one of the family's usual
ones, and of the words that only this family uses; otherwise it is "unknown".
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import draw, drawn, read_table, text_slices

#: Usual notices of each family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "Creative Commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.",
        "See the GNU General Public License for more details.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Reserved rights": [
        "All rights reserved.",
    ],
}
UNKNOWN, ORDINARY = "unknown", "ordinary"
#: Notices of no family above.
OTHER_NOTICES = [
    "Copyright (c) 2020 by the authors.",
    "Copyright © 2020 the contributors.",
    "Licensed under the terms of the license in the file LICENSE.",
    "This software is licensed under the Eclipse Public License, version 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the ISC License.",
    "Released into the public domain.",
    "This is free and unencumbered software released into the public domain.",
    "This file is proprietary and confidential.",
    "Unauthorized copying of this file is strictly prohibited.",
    "No part of this publication may be reproduced without the prior written permission of the publisher.",
    "Do not copy or distribute this document without permission of the owner.",
    "This material may not be published, broadcast, rewritten or redistributed.",
    "Reproduction and redistribution are prohibited without permission.",
    "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted.",
]
#: Ordinary sentences with words that notices use.
MENTIONS = [
    "She got her driving licence in May.",
    "He lost his driver's license on the way home.",
    "The restaurant has no license to sell wine.",
    "They asked for permission to leave early.",
    "The teacher gave them permission to use the room.",
    "The table by the window was reserved for us.",
    "All people have equal rights.",
    "The club is open to the public, and parking is free.",
    "The book was released in May, and the film was distributed by a small company.",
    "Smoking is strictly prohibited in this part of the building.",
]
WORD = re.compile(r"[^\W_]+")
#: What keeps a line from serving as ordinary text in training.
NAMED = re.compile(r"licen[cs]e|permission|redistribut|rights[\W_]+reserved|copyright|©|public domain|proprietary|unauthori[sz]ed", re.IGNORECASE)
SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?=[^\W\d_a-z])|(?<=[.!?])[\W_]{0,9}$")


def features(paragraph: str) -> set[str]:
    """The paragraph's words and pairs of neighbouring words, in lower case."""
    words = WORD.findall(paragraph.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


def own_wording() -> list[tuple[str, set[str], set[str]]]:
    """Each usual notice's family, its wording, and the part of it that no other family's notices have."""
    wordings = [(family, features(n)) for family, notices in [*NOTICES.items(), (UNKNOWN, OTHER_NOTICES)] for n in notices]
    return [(family, own, own.difference(*(w for f, w in wordings if f != family))) for family, own in wordings if family != UNKNOWN]


WORDINGS = own_wording()
#: Lines are joined up to so many words, twice those of the longest usual notice.
MOST_WORDS = 2 * max(len(WORD.findall(n)) for notices in NOTICES.values() for n in notices)


def sentences(text: str) -> Iterator[list[tuple[int, str]]]:
    """The text's sentences, as parts with the number of their line; a line without words ends one too."""
    own: list[tuple[int, str]] = []
    for i, line in enumerate(text.split("\n")):
        parts = SENTENCE_END.split(line) if WORD.search(line) else ["", ""]
        for n, part in enumerate(parts):
            if n and own:
                yield own
                own = []
            if WORD.search(part):
                own.append((i, part))
    if own:
        yield own


def goes_on(part: str) -> bool:
    """Whether a line continues the one before: its first word is in lower case."""
    return WORD.search(part)[0][0].islower()


@dataclass
class LicenseModel:
    numbers: dict[str, int]  # of features
    weights: np.ndarray  # features, then the bias, by classes
    classes: list[str]
    sure: float  # the probability that a notice needs
    known: float = 0.5  # the share of a notice's probability that its family needs

    def __post_init__(self):
        """For each feature, the most it can add to the log odds of a notice; `lacking` is what a notice needs of them in all."""
        ordinary = self.classes.index(ORDINARY)
        odds = np.delete(self.weights - self.weights[:, [ordinary]], ordinary, axis=1)
        most = odds.max(axis=1)
        self.evidence = {f: float(most[i]) for f, i in self.numbers.items() if most[i] > 0}
        self.lacking = float(np.log(self.sure / (1 - self.sure)) - np.log(np.exp(odds[-1]).sum())) - 1e-9

    def may_hold_notice(self, sentence: str) -> bool:
        """False only if no part of the sentence can be a notice, as even its evidence for one, all taken together, is too little."""
        return sum([self.evidence[f] for f in features(sentence) if f in self.evidence]) >= self.lacking

    def probabilities(self, paragraph: str) -> np.ndarray:
        own = [self.numbers[f] for f in features(paragraph) if f in self.numbers]
        z = self.weights[[*own, -1]].sum(axis=0)
        e = np.exp(z - z.max())
        return e / e.sum()

    def notice(self, paragraph: str) -> tuple[str, float, float] | None:
        """The paragraph's family or "unknown", with the probability that it is a notice and its likeness to a usual one; None for ordinary text."""
        chances = self.probabilities(paragraph)
        sure = 1 - float(chances[self.classes.index(ORDINARY)])
        if sure < self.sure:
            return None
        family, share = self.likeliest(chances)
        there = features(paragraph)
        alike = [(len(usual & there) / len(usual), len(own & there) / len(own)) for name, usual, own in WORDINGS if name == family]
        likeness, own = max(alike, key=min, default=(0.0, 0.0))
        return (family if share >= self.known and min(likeness, own) >= 0.5 else UNKNOWN), sure, likeness

    def likeliest(self, chances: np.ndarray) -> tuple[str, float]:
        """The likeliest class of a notice, and its share of the probability that it is one at all."""
        notice = chances[: self.classes.index(ORDINARY)]
        return self.classes[int(notice.argmax())], float(notice.max() / notice.sum())

    def sentence_notices(self, parts: list[tuple[int, str]]) -> list[tuple[int, str, float, float]]:
        """The notices of a sentence, each with its first line: the groups of neighbouring lines most like a usual notice."""
        words = [len(WORD.findall(part)) for _, part in parts]
        groups = []
        for start in range(len(parts)):
            end = start + 1
            while end <= len(parts) and (end == start + 1 or sum(words[start:end]) <= MOST_WORDS):
                if found := self.notice(" ".join([part for _, part in parts[start:end]])):
                    known = found[0] != UNKNOWN
                    groups.append((not known, -found[2] if known else -found[1], end - start, start, found))
                end += 1
        taken, chosen = [False] * len(parts), []
        for *_, size, start, found in sorted(groups):
            if not any(taken[start : start + size]):
                taken[start : start + size] = [True] * size
                chosen.append((start, start + size, found))
        notices: list[tuple[int, int, tuple[str, float, float]]] = []
        for start, end, found in sorted(chosen):
            if notices and notices[-1][1] == start:
                first, _, before = notices[-1]
                families = {found[0], before[0]}
                if families == {UNKNOWN} or goes_on(parts[start][1]) and len(families - {UNKNOWN}) == 1:  # the same notice
                    notices[-1] = first, end, found if before[0] == UNKNOWN else before
                    continue
            notices.append((start, end, found))
        return [(parts[start][0], *found) for start, _, found in notices]

    def notices(self, text: str) -> list[dict]:
        """All notices of a text, with the number of their first line, from 0."""
        found = [n for parts in sentences(text) if self.may_hold_notice(" ".join([part for _, part in parts])) for n in self.sentence_notices(parts)]
        return [dict(zip(("paragraph", "family", "probability", "likeness"), n)) for n in found]


def fit(lines: list[str], copies: int = 40, steps: int = 300, seed: int = 7) -> LicenseModel:
    """Learn from the usual notices and from ordinary lines of the corpus.

    Each notice is used `copies` times, with words left out and ordinary lines
    around it.
    """
    chance = random.Random(seed)
    ordinary = [line for line in lines if line.strip() and not NAMED.search(line)] or [""]
    kept_back, ordinary = ordinary[::5], ordinary[1::5] + ordinary[2::5] + ordinary[3::5] + ordinary[4::5] or [""]
    known = NOTICES | {UNKNOWN: OTHER_NOTICES}
    classes = [*known, ORDINARY]
    texts = [(line, ORDINARY) for line in [*ordinary, *[*MENTIONS, ""] * copies]]
    for family, notices in known.items():
        for notice in notices:
            for copy in range(copies):
                words = [w for w in notice.split() if copy == 0 or chance.random() > 0.1]
                around = [chance.choice(ordinary), ""][copy % 2]
                texts.append((f"{around} {' '.join(words)}", family))
    usual = set().union(*(features(n) for notices in [*known.values(), MENTIONS] for n in notices))
    numbers = {f: i for i, f in enumerate(sorted(usual))}  # other wording says nothing about licences
    x = np.zeros((len(texts), len(numbers) + 1))
    x[:, -1] = 1
    for row, (text, _) in enumerate(texts):
        x[row, [numbers[f] for f in features(text) if f in numbers]] = 1
    own = np.array([name for _, name in texts])[:, None] == np.array(classes)
    share = own / own.sum(axis=0)
    weights = np.zeros((x.shape[1], len(classes)))
    for _ in range(steps):
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights -= 2.0 * (x.T @ ((p - own) * share.sum(axis=1, keepdims=True)) / len(classes) + 1e-5 * weights)
    model = LicenseModel(numbers, weights, classes, 0.5)
    # Halfway between certain and the surest that it is of a line that was kept back.
    sure = min(0.95, (1 + max([0.0, *(1 - float(model.probabilities(line)[-1]) for line in kept_back)])) / 2)
    # A family needs a larger share than it gets from notices of no family that were not trained on.
    others = [" ".join([w for w in notice.split() if chance.random() > 0.2]) for notice in OTHER_NOTICES for _ in range(copies)]
    wrong = sorted(share for name, share in (model.likeliest(model.probabilities(o)) for o in others) if name != UNKNOWN)
    return LicenseModel(numbers, weights, classes, sure, min(0.9, max([0.5, *wrong])))


def training_lines(docs: DataFrame, texts: int = 300, longest: int = 20_000) -> list[str]:
    """The lines of about `texts` documents, chosen by a hash of doc_id and text among those of up to `longest` characters."""
    known = docs.where(F.length("text").between(1, longest))
    some = known.where(draw("doc_id", "text") < drawn(texts, known.count())).select("text")
    return [line for (text,) in sorted(some.collect()) for line in text.split("\n")]


def scanned(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """The licence notices of each whole text: doc_id, families, notices.

    `families` names each family found once, by name; `notices` has each
    notice's paragraph (its first line, from 0), family, probability and likeness
    to usual wording.  A notice of no family is "unknown".  Both are empty for
    texts that are NULL or have no notice.
    Repeated rows give a row each; other columns of `docs` are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())]))

    def scan(batches):
        for part, texts in text_slices(batches):
            found = [known.value.notices(t) for t in texts]
            families = [sorted({n["family"] for n in own}) for own in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(families, pa.list_(pa.string())), pa.array(found, kind)], ["doc_id", "families", "notices"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, families array<string>, "
        "notices array<struct<paragraph: int, family: string, probability: double, likeness: double>>",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document of a corpus folder."""
    docs = read_table(spark, root, "documents")
    return scanned(docs, fit(training_lines(docs)))

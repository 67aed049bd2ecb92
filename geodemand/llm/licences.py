"""Find licence notices in texts with a paragraph classifier trained on known notices.

A paragraph is a line, or some lines that a notice runs across. Its features are the word pairs and triples that also
stand in some known notice, so most paragraphs have none and cost one lookup.
A softmax regression names the licence family or says "unknown"; the least
probability it must reach is calibrated on ordinary paragraphs of the corpus.
A finding counts once the paragraph also holds enough of a known notice of
that family.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from geodemand.llm.words import ALPHANUMERIC, Words, with_columns

#: Customary wordings of notices, by licence family.
NOTICES: dict[str, list[str]] = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GPL, version 2 or later",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl": [
        "licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "mpl": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "epl": [
        "made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 1.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain",
        "Released under the Unlicense",
        "SPDX-License-Identifier: Unlicense",
    ],
    "zlib": [
        "This software is provided 'as-is', without any express or implied warranty",
        "Released under the zlib License",
        "SPDX-License-Identifier: Zlib",
    ],
    "boost": [
        "Distributed under the Boost Software License, Version 1.0",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "cc0": [
        "Released under CC0 1.0 Universal",
        "dedicated the work to the public domain by waiving all of his or her rights",
    ],
    "all-rights-reserved": ["Copyright. All rights reserved", "All rights reserved. No part may be reproduced"],
}
UNKNOWN = "unknown"
#: Share of a known notice that makes a paragraph one.
NOTICE_SHARE = 0.6
FIELDS = (
    "n_paragraphs long, licences array<string>, "
    "findings array<struct<paragraph: int, family: string, probability: double, notice_share: double>>"
)


@dataclass
class Paragraphs:
    """Vocabulary features of the paragraphs that have any."""

    count: np.ndarray  # lines of each text
    text: np.ndarray  # for each paragraph with features: its text,
    number: np.ndarray  # the number of its first line there,
    run: np.ndarray  # that of the first line joined with it,
    joined: np.ndarray  # whether it is all these lines, not one,
    features: np.ndarray  # and one row of flags, one for each vocabulary entry


def paragraph_features(texts: list[bytes | None], vocabulary: np.ndarray) -> Paragraphs:
    """Each line with features, then each run of lines that known word runs cross.

    A line without words ends a run.
    """
    words = Words(texts, ALPHANUMERIC, lower=True)
    breaks = np.flatnonzero(words.data == ord("\n"))
    text_of = words.text_of_word()
    line = np.searchsorted(breaks, words.starts) + text_of  # counts on through all texts
    bounds = np.searchsorted(breaks, words.at) + np.arange(len(words.at))
    block = np.cumsum(np.diff(line, prepend=line[:1]) > 1)
    rows, columns = [], []
    for k in (2, 3):
        begins, hashes = words.windows(k)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.flatnonzero((vocabulary[at] == hashes) & (block[begins] == block[begins + k - 1]))
        rows.append(np.stack([begins[known], begins[known] + k - 1]))
        columns.append(at[known])
    begins, ends = np.concatenate(rows, axis=1)
    column, start, end = np.concatenate(columns), line[begins], line[ends]
    crossed = np.bincount(start + 1, minlength=bounds[-1] + 2) - np.bincount(end + 1, minlength=bounds[-1] + 2)
    goes_on = np.cumsum(crossed) > 0  # lines joined with the one before
    run = np.maximum.accumulate(np.where(goes_on, 0, np.arange(len(goes_on))))
    parts = []
    for joined, chosen, first in ((False, start == end, start), (True, goes_on[start] | goes_on[start + 1], run[start])):
        paragraphs, at, row = np.unique(first[chosen], return_index=True, return_inverse=True)
        flags = np.zeros((len(paragraphs), len(vocabulary)), np.float32)
        flags[row, column[chosen]] = 1
        text = text_of[begins[chosen][at]]
        parts.append((text, paragraphs - bounds[text], run[paragraphs] - bounds[text], np.full(len(text), joined), flags))
    return Paragraphs(np.diff(bounds), *(np.concatenate(p) for p in zip(*parts, strict=True)))


@dataclass
class Classifier:
    families: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray  # families x (vocabulary + 1); the last column is the intercept
    least: float  # calibrated probability
    notices: np.ndarray  # one row of flags for each known notice
    notice_family: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        x = features @ self.weights[:, :-1].T + self.weights[:, -1]
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train(docs: DataFrame, id: str = "doc_id", text: str = "text", sample: int = 300, rounds: int = 400) -> Classifier:
    """Fit the classifier on known notices and ordinary paragraphs.

    The paragraphs come from ``sample`` texts, those with the smallest hash of
    their id, without those that hold a known notice or speak of a licence.
    Notices are learnt whole, in parts, and with ordinary words around them. The
    least probability is one that 99 in 100 of the held-back half of the ordinary
    paragraphs don't exceed for any family, and 0.5 at least.
    """
    ids = docs.select(F.col(id).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text")).join(F.broadcast(ids), "id")
    chosen = rows.orderBy("id", "text").select("text").limit(sample).collect()
    families = [UNKNOWN, *NOTICES]
    known = [(families.index(f), n.encode()) for f, wordings in NOTICES.items() for n in wordings]
    texts = [n for _, n in known]
    words = Words(texts, ALPHANUMERIC, lower=True)
    vocabulary = np.unique(np.concatenate([words.windows(k)[1] for k in (2, 3)]))
    notices = dense(texts, vocabulary)
    found = paragraph_features([t for (t,) in chosen], vocabulary)
    run = list(zip(found.text.tolist(), found.run.tolist(), strict=True))
    held = notice_shares(found.features, notices).max(axis=1) >= NOTICE_SHARE
    noticed = {r for r, h in zip(run, held, strict=True) if h}
    left_out = {(r[0], n) for r, n in zip(run, found.number.tolist(), strict=True) if r in noticed}
    lines = [((i, n), p) for i, (t,) in enumerate(chosen) for n, p in enumerate((t or b"").split(b"\n"))]
    plain = [p for at, p in lines if p.strip() and b"licen" not in p.lower() and at not in left_out]
    draw = np.random.default_rng(0)
    examples, labels = [], []
    for family, notice in known:
        parts = notice.split()
        for _ in range(30):
            lost = draw.integers(0, 1 + len(parts) // 4)
            around = plain[draw.integers(len(plain))].split() if plain else []
            cut = draw.integers(0, 1 + min(12, len(around)))
            examples.append(b" ".join([*around[:cut], *parts[: len(parts) - lost], *around[cut : 2 * cut]]))
            labels.append(family)
    taught, held = plain[::2], plain[1::2]
    x = dense(examples + taught, vocabulary)
    y = np.eye(len(families), dtype=np.float32)[labels + [0] * len(taught)]
    fitted = Classifier(families, vocabulary, np.zeros((len(families), len(vocabulary) + 1), np.float32), 0.5, notices, np.array([f for f, _ in known]))
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    speed = np.zeros_like(fitted.weights)
    for _ in range(rounds):
        slope = (fitted.probabilities(x) - y).T @ x1 / len(x) + 1e-5 * fitted.weights
        speed = 0.9 * speed - 2.0 * slope
        fitted.weights = fitted.weights + speed
    if held:
        highest = fitted.probabilities(dense(held, vocabulary))[:, 1:].max(axis=1)
        fitted.least = float(max(0.5, np.quantile(highest, 0.99, method="lower")))
    return fitted


def dense(paragraphs: list[bytes], vocabulary: np.ndarray) -> np.ndarray:
    """One row of features for each paragraph, with or without any."""
    found = paragraph_features([p.replace(b"\n", b" ") for p in paragraphs], vocabulary)
    rows = np.zeros((len(paragraphs), len(vocabulary)), np.float32)
    rows[found.text] = found.features
    return rows


def notice_shares(features: np.ndarray, notices: np.ndarray) -> np.ndarray:
    """The share of each known notice that each paragraph holds."""
    return features @ notices.T / np.maximum(notices.sum(axis=1), 1)


def find_licences(docs: DataFrame, classifier: Classifier, text: str = "text", keep_text: bool = True, notice_share: float = NOTICE_SHARE) -> DataFrame:
    """``docs`` with the licence notices in each text.

    Adds ``n_paragraphs`` (lines), ``licences`` (families found, sorted) and
    ``findings``: number of the first line from 0, family, probability, and the share of
    the closest known notice of that family that the paragraph holds, at least
    ``notice_share``. A null or empty text has no findings; repeated rows are
    read one by one; input columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def look(texts: list[bytes | None]) -> dict[str, object]:
        c = shared.value
        found = paragraph_features(texts, c.vocabulary)
        chance = c.probabilities(found.features)
        family = chance.argmax(axis=1)
        alike = notice_shares(found.features, c.notices)
        alike = np.where(c.notice_family == family[:, None], alike, 0).max(axis=1, initial=0)
        sure = (family > 0) & (chance.max(axis=1) >= c.least) & (alike >= notice_share)
        sure = np.flatnonzero(sure)
        # Joined lines count where they hold more of a notice than each of them.
        runs = {(found.text[i], found.run[i]): alike[i] for i in sure if found.joined[i]}
        lines = [i for i in sure if not found.joined[i] and alike[i] >= runs.get((found.text[i], found.run[i]), 0)]
        named = {(found.text[i], found.run[i], family[i]) for i in lines}
        whole = [i for i in sure if found.joined[i] and (found.text[i], found.run[i], family[i]) not in named]
        findings: list[list[dict]] = [[] for _ in texts]
        for i in sorted(lines + whole, key=lambda i: found.number[i]):
            findings[found.text[i]].append(
                {
                    "paragraph": int(found.number[i]),
                    "family": c.families[family[i]],
                    "probability": float(chance[i, family[i]]),
                    "notice_share": float(alike[i]),
                }
            )
        return {
            "n_paragraphs": [n if t else 0 for n, t in zip(found.count, texts, strict=True)],
            "licences": [sorted({f["family"] for f in row}) for row in findings],
            "findings": findings,
        }

    return with_columns(docs, text, FIELDS, look, keep_text)

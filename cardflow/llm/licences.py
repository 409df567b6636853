"""Licence scans: passages anywhere in a text that match a notice or text of a licence.

Texts are normalised to lower-case words of letters and digits, so comment
marks and line breaks do not matter. A window of a document matches a template
if the Dice coefficient of their sets of word pairs reaches the threshold.
Sizes alone rule out most: sets of a and b pairs cannot reach t unless the
smaller has at least t / (2 - t) of the larger, so a window that long must hold
that share of the template's pairs before it is compared. Where windows
overlap, only the best match is reported; so versions of a licence, which share
nearly all words, are told apart.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents
from cardflow.llm.words import mix, parts, span_hashes, text_bytes, word_spans

_GNU = (
    "{program} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
    "Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_GNU_ONLY = (
    "{program} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free "
    "Software Foundation; version {version} of the License."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
_MIT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)


def _gnu(name: str, version: str, short: str) -> list[str]:
    notices = [t.format(program=p, name=name, version=version) for t in (_GNU, _GNU_ONLY) for p in ("This program", "This library")]
    return [*notices, f"This work is licensed under the GNU {name}, version {version}.", f"Licensed under the {short} version {version}."]


def _creative_commons(letters: str, name: str) -> list[str]:
    return [f"Licensed under CC {letters} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]


#: Notices by which texts are put under a licence, and the texts of the short licences.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "AGPL"),
    "Apache-1.1": ["Licensed under the Apache Software License, Version 1.1."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD + _BSD_END],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        _BSD + _BSD_NAMES + _BSD_END,
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "GPL-2.0": _gnu("General Public License", "2", "GPL"),
    "GPL-3.0": _gnu("General Public License", "3", "GPL"),
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "LGPL"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "LGPL"),
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT,
        _MIT + " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ],
}

_LETTERS = np.arange(256) >= 0x80
_LETTERS[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word with the next of its text, the text's number, and the bytes there at which the two begin and end."""
    raw, bounds = text_bytes(texts)
    starts, ends, offsets = word_spans(raw, bounds, _LETTERS)
    words = span_hashes(raw, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    both = text[:-1] == text[1:]
    pairs = mix(words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:])
    text = text[:-1][both]
    return pairs[both], text, starts[:-1][both] - bounds[text], ends[1:][both] - bounds[text]


def dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


def _windows(codes: np.ndarray, at: np.ndarray, size: int, least: float) -> Iterator[tuple[float, int, int]]:
    """Similarity, first and last place of windows that match a template of ``size`` pairs.

    ``codes`` and ``at`` name the template's pairs in the text and say where they
    stand. From each place the best window begins that ends at another.
    """
    share = least / (2 - least)
    inside = np.searchsorted(at, at + size / share + 1e-9) - np.arange(len(at))
    for i in np.flatnonzero(inside >= share * size).tolist():
        some = slice(i, i + int(inside[i]))
        first = np.zeros(inside[i], np.int64)
        first[np.unique(codes[some], return_index=True)[1]] = 1
        similarity = 2 * np.cumsum(first) / (at[some] - at[i] + 1 + size)
        best = int(np.argmax(similarity))
        if similarity[best] >= least:
            yield float(similarity[best]), int(at[i]), int(at[i + best])


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """(doc_id, licence, start, end, similarity) of each passage of ``docs`` (doc_id, text) that matches a template.

    ``start`` and ``end`` are bytes of the whole text. Passages of one text do
    not overlap: of several matches for a place the most similar counts, then
    the longest. Null and empty texts match nothing. Rows count each for itself,
    also without doc_id or if they repeat. Other columns are ignored.
    """
    known = [(name, np.unique(word_pairs(pa.array([t]))[0])) for name, texts in templates.items() for t in texts]
    vocabulary = np.unique(np.concatenate([p for _, p in known]))
    holds = np.stack([np.isin(vocabulary, p) for _, p in known])
    apart = int(max(len(p) for _, p in known) * 2 / least) + 1

    def matches(texts: pa.Array) -> list[tuple[int, str, int, int, float]]:
        pairs, text, start, end = word_pairs(texts)
        code = np.minimum(np.searchsorted(vocabulary, pairs), len(vocabulary) - 1)
        place = np.flatnonzero(vocabulary[code] == pairs)
        code = code[place]
        # Texts lie so far apart that no window reaches from one into the next.
        at = place + text[place] * apart
        found = []
        for (name, template), member in zip(known, holds):
            some = member[code]
            found += [(-x, a - b, a, b, name) for x, a, b in _windows(code[some], at[some], len(template), least)]
        taken: list[tuple[int, int]] = []
        out = []
        for x, _, a, b, name in sorted(found):
            i = bisect(taken, (a, b))
            if (i and taken[i - 1][1] >= a) or (i < len(taken) and taken[i][0] <= b):
                continue
            taken.insert(i, (a, b))
            first, last = place[np.searchsorted(at, [a, b])]
            out.append((int(text[first]), name, int(start[first]), int(end[last]), -x))
        return sorted(out)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in parts(batch.column("text")):
                rows = matches(batch.column("text").slice(a, b - a))
                if rows:
                    row, *columns = map(pa.array, zip(*rows))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a).take(row), *columns], ["doc_id", "licence", "start", "end", "similarity"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, licence string, start long, end long, similarity double"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(documents(spark, folder))

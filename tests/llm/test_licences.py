"""Licence scans: the right licence for known notices, and the best window by brute force."""

import random
import re

from cardflow.llm.licences import TEMPLATES, dice, find_licences

NOTICES = {
    "GPL-2.0": "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n#\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "MIT": "Copyright 2020 Jane Doe. Released under the MIT License.",
    "ISC": "Copyright (c) 2020, Jane Doe\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
}


def pairs(text):
    words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return list(zip(words, words[1:]))


def test_notices_get_their_own_licence(spark):
    around = "Prose of no licence stands before it, {} and after it as well."
    rows = [(i, around.format(f"\n{t}\n") if i % 2 else t, "clash") for i, t in enumerate([*NOTICES.values()] * 2 + [*NOTICES.values()])]
    rows += [(100, None, "x"), (101, "", "x"), (None, NOTICES["MIT"], "x"), (102, "word " * 300_000 + NOTICES["MIT"], "x"), (103, "under the terms of the licence", "x")]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string, licence string")).collect()
    want = [(i, name) for i, name in enumerate([*NOTICES] * 3)] + [(102, "MIT"), (None, "MIT")]
    assert sorted(((r["doc_id"], r["licence"]) for r in got), key=str) == sorted(want, key=str)


def test_best_window_equals_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for i in range(60):
        words = rng.choice([t for ts in TEMPLATES.values() for t in ts if len(t) < 260]).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"other{rng.randrange(1000)}"
        texts.append(" ".join([*(f"a{i}x{k}" for k in range(6)), *words, *(f"b{i}x{k}" for k in range(6))]))
    got = {}
    for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got[r["doc_id"]] = max(got.get(r["doc_id"], 0), r["similarity"])
    templates = [set(pairs(t)) for ts in TEMPLATES.values() for t in ts]
    for i, text in enumerate(texts):
        p = pairs(text)
        if len(set(p)) < len(p):
            continue
        best = max([dice(set(p[a:b]), t) for t in templates for a in range(len(p)) if p[a] in t for b in range(a + 1, min(len(p), a + 2 * len(t)) + 1)], default=0)
        assert abs(got.get(i, 0) - best) < 1e-12 if best >= 0.8 else i not in got

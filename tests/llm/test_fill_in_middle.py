"""Fill-in-the-middle texts against plain Python, on small tables built here that hold odd rows."""

import hashlib
import random
import re

import pytest

from cardflow.llm.fill_in_middle import fill_in_middle, restored

SCHEMA = "doc_id long, text string, n string, output int"


def expected(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by slicing strings."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    pieces = ["word", "né", "日本語", "😀", " ", "\n", "\t\x0b", "  ", "<P", ">", "<", "<S", " ", "\x1f", "\x00", "\\0", " "]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(400)]
    texts += ["", None, " ", "\n\n", "one", " one ", "holds <M> itself", "word " * 200_000, "x" * 500_000]
    out = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return [*out, (None, "no id here", None, None), (None, None, None, None), (3, "the same id, another text", None, None), out[5], out[5]]


def test_equals_plain_python(spark, rows):
    got = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = [(i, *expected(i, t)) for i, t, *_ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {"plain", "psm", "spm"} == {r["form"] for r in got}


def test_texts_are_rebuilt_exactly(spark, rows):
    back = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).select("doc_id", restored().alias("text")).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(((i, t or "") for i, t, *_ in rows), key=repr)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0

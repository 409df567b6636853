"""The Merkle manifest against one built by plain Python, on small tables built here that hold odd rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardflow.llm.manifest import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = [None if x is None else str(x) for x in (*row[:4], text)]
    return digest(*("-" if x is None else f"{len(x.encode())}:{x}" for x in fields))


def tree(nodes):
    """The root, and for each node the runs it belongs to on the way up, with its place there."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            ways[i].append((nodes[k // 3 * 3 : k // 3 * 3 + 3], k % 3))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [k // 3 for k in at]
    return nodes[0], ways


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r, leaf(r, r[4])) for r in rows if r[1] == s), key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[1])) for s in sources}
    trees = {s: tree([d for _, d in leaves[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    for s, above in zip(sources, upper):
        for (row, own), way in zip(leaves[s], trees[s][1]):
            back = leaf(row, row[4] and row[4].replace("\n", ""))
            for run, k in way + above:
                back = digest(*run[:k], back, *run[k + 1 :])
            proof = "".join(x for run, k in way + above for i, x in enumerate(run) if i != k)
            yield row[0], own, trees[s][0], root, proof, back, back == root


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["web", "", None, "ß", "~", "Z", "z"]
    out = [(i, rng.choice(sources), rng.choice(["en", None, ""]), i, rng.choice(["a\nb", "plain", "", None, "é\n"]), "x", 1) for i in range(230)]
    return [*out, (500, "alone", None, None, "one\nleaf", None, None), (None, "hot", None, None, "no id", None, None), (501, "hot", "en", 1, "y\n" * 200_000, None, 0),
            (7, "hot", "en", 3, "the same id", None, 0), (2**62 + 1, "hot", "en", 3, "large id", None, 0), out[9], out[9]]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_plain_python(spark, rows, levels):
    got = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), F.replace("text", F.lit("\n"), F.lit("")), levels)
    got = [tuple(r) for r in got.withColumn("proof", F.array_join("proof", "")).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    assert {r[-1] for r in got} == {True, False}


def test_own_texts_are_verified(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert manifest(table).where("verified").count() == len(rows)
    one = manifest(table.where("doc_id = 500")).first()
    assert one["leaf"] == one["subroot"] == one["root"] and not one["proof"]
    assert manifest(table.limit(0)).count() == 0

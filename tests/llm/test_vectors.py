"""Embedding groups against all cosines, on small vectors built here."""

import numpy as np
import pytest

from cardflow.llm import similar_vectors as module
from cardflow.llm.similar_vectors import similar_vectors


def brute_force(x):
    """Whether each pair is linked, and the smallest place reachable from each."""
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while True:
        new = np.array([min([group[i], *group[near[i]]]) for i in range(len(x))])
        if (new == group).all():
            return near, group
        group = new


@pytest.mark.parametrize("kind", ["double", "float"])
def test_links_equal_brute_force(spark, kind):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 12)).astype(np.float32).astype(float)
    x[200:300] = (x[:100] + 0.2 * rng.standard_normal((100, 12))).astype(np.float32)
    x[300:330] = x[0]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6, [float("inf")] * 12, [], [1.0, 2.0]]
    rows = [(i, v.tolist(), "label") for i, v in enumerate(x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    near, group = brute_force(x)
    want = {(i, int(near[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(x))} | {(1000 + i, 0, 1000 + i, True) for i in range(len(odd))}
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, copies string")
    assert {tuple(r) for r in similar_vectors(table).collect()} == want
    assert similar_vectors(table.limit(0)).count() == 0


def test_many_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL_ROWS", 40)
    monkeypatch.setattr(module, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(7)
    x = rng.standard_normal((1500, 24))
    # Near copies at a cosine of about 0.96, and a group of many.
    x[700:1400] = x[:700] + 0.29 * rng.standard_normal((700, 24))
    x[1400:] = x[3] + 0.1 * rng.standard_normal((100, 24))
    near, group = brute_force(x)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    exact = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table, visits=None).collect()}
    assert exact == {i: (int(near[i].sum()), int(group[i])) for i in range(len(x))}
    quick = {r["vec_id"]: r["n_links"] for r in similar_vectors(table).collect()}
    assert all(n <= exact[i][0] for i, n in quick.items())
    assert sum(quick.values()) >= 0.9 * near.sum()
    # Pairs alone, without the group of many.
    pairs = [i for i in range(4, 700) if near[i, i + 700]]
    assert sum(quick[i] > 0 for i in pairs) >= 0.9 * len(pairs)


def test_repeated_ids_count_by_their_own_vector(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [0.01, 1.0]), (4, [-1.0, 0.0]), (None, [-1.0, 0.0])]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 1, 4, True), (None, 1, 4, False)], key=repr
    )

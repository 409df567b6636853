"""Packing without padding: every id once, and only full or power-of-two sequences."""

import random

import pytest

from cardflow.llm.full_sequences import fill_sequences
from cardflow.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, start string, offset int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of all lengths, a very long one, and odd rows."""
    rng = random.Random(11)
    texts = [" ".join(rng.choices(["the", "small", "river", "naïve", "Zürich", "and,"], k=rng.choice([1, 2, 7, 30, 63, 64, 200]))) for _ in range(150)]
    out = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return [*out, (800, "river " * 50_000, None, 1), (900, None, None, None), (901, "", "x", 2), (902, " \n", "x", 2), (None, "no id", "x", 2), out[3], out[3]]


@pytest.mark.parametrize("capacity", [64, 1])
def test_every_id_lies_in_one_sequence(spark, rows, capacity):
    from tokenizers import Tokenizer

    some = rows if capacity > 1 else [r for r in rows if r[0] != 800]
    encode = Tokenizer.from_file(tokenizer_file()).encode
    want = sorted([*encode(t or "", add_special_tokens=False).ids, 1] for _, t, *_ in some)
    got = fill_sequences(spark.createDataFrame(some, SCHEMA).repartition(3), tokenizer_file(), 1, capacity).toPandas()
    assert all(len(x) == 4 * n for x, n in zip(got["ids"], got["length"]))
    lengths = got.groupby("sequence_id")["length"].sum()
    assert lengths.max() <= capacity and all(n & (n - 1) == 0 for n in lengths)
    assert (lengths < capacity).sum() <= 3 * capacity.bit_length()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
    texts = []
    for doc, pieces in got.sort_values("start").groupby("doc_id", dropna=False):
        copies = (pieces["start"] == 0).sum()
        # Rows that repeat are alike here, so every copy-th piece gives one of them.
        one = pieces.iloc[::copies]
        data = b"".join(one["ids"])
        assert list(one["start"]) == [0, *one["length"].cumsum()[:-1]] and set(pieces["doc_tokens"]) == {len(data) // 4}
        texts += [[int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]] * copies
    assert sorted(texts) == want


def test_empty_table_and_wrong_capacity(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fill_sequences(none, tokenizer_file(), 1, 64).count() == 0
    with pytest.raises(ValueError):
        fill_sequences(none, tokenizer_file(), 1, 100)

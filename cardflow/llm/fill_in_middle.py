"""Fill-in-the-middle training texts: a middle part moved to the end, behind markers.

Texts are cut into units of white space and a word, and whole units go to the
prefix, the middle and the suffix. A batch is transformed by Arrow's own
functions alone: units become list arrays, which are flattened with the index
of their text; each unit's ordinal decides its part; the parts are filtered out,
made lists again and joined. Where the cuts lie depends on ``seed`` and doc_id
only, so a retried task gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents
from cardflow.llm.words import parts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are transformed, and of 100 of these, how many put the suffix first.
TRANSFORMED, SUFFIX_FIRST = 50, 80

_UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
_CUT = b"\xff"  # in no UTF-8 text
_OUTPUT = "n long, form string, prefix_chars long, middle_chars long, output string"


def draws(seed: int, doc_id: str = "doc_id") -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that ``seed`` and the id decide; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _modulo(x: pa.Array, n: pa.Array) -> pa.Array:
    return pc.subtract(x, pc.multiply(pc.divide(x, n), n))


def _lists(sizes: pa.Array, values: pa.Array) -> pa.Array:
    offsets = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(sizes)])
    return pa.ListArray.from_arrays(offsets.cast(pa.int32()), values)


def _text(values: pa.Array) -> pa.Array:
    return values.cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))


def transform(texts: pa.Array, draw: list[pa.Array]) -> list[pa.Array]:
    """The columns of ``_OUTPUT`` for ``texts`` without nulls and the four draws of each."""
    raw = texts.cast(pa.binary())
    units = pc.split_pattern(pc.replace_substring_regex(raw, pattern=_UNIT, replacement=b"\\0" + _CUT), pattern=_CUT)
    # Behind the last unit stands an empty one.
    n = pc.subtract(pc.list_value_length(units).cast(pa.int64()), 1)
    of_text, flat = pc.list_parent_indices(units), pc.list_flatten(units)
    before = pc.subtract(pc.cumulative_sum(pc.add(n, 1)), pc.add(n, 1))
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), before.take(of_text))
    places = pc.add(n, 1)
    first, second = _modulo(draw[0], places), _modulo(draw[1], places)
    low, high = pc.min_element_wise(first, second), pc.max_element_wise(first, second)
    in_prefix, in_suffix = pc.less(ordinal, low.take(of_text)), pc.greater_equal(ordinal, high.take(of_text))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
    prefix, middle, suffix = (
        _text(pc.binary_join(_lists(size, flat.filter(role)), b""))
        for size, role in ((low, in_prefix), (pc.subtract(high, low), in_middle), (pc.add(pc.subtract(n, high), 1), in_suffix))
    )
    text = _text(raw)
    marked = pc.match_substring_regex(raw, pattern="|".join((PREFIX, SUFFIX, MIDDLE)))
    plain = pc.or_(pc.or_(pc.equal(n, 0), marked), pc.greater_equal(_modulo(draw[2], pa.scalar(100)), TRANSFORMED))
    suffix_first = pc.less(_modulo(draw[3], pa.scalar(100)), SUFFIX_FIRST)
    p, s, m, nothing = (pa.scalar(x) for x in (PREFIX, SUFFIX, MIDDLE, ""))
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
    null = pa.scalar(None, pa.int64())
    return [
        n,
        pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        pc.if_else(plain, null, pc.utf8_length(prefix).cast(pa.int64())),
        pc.if_else(plain, null, pc.utf8_length(middle).cast(pa.int64())),
        pc.if_else(plain, text, pc.if_else(suffix_first, spm, psm)),
    ]


def fill_in_middle(docs: DataFrame, seed: int = 42) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    ``n`` is the number of units. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first) or ``plain``: the text as it is, because it drew no
    transformation, is empty or null (then empty), or holds a marker itself.
    Rows that repeat a doc_id are cut by the same draws, each by its own number
    of units; rows without one count as an empty id. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a, b in parts(whole.column("text")):
                batch = whole.slice(a, b - a)
                columns = transform(batch.column("text"), [batch.column(f"draw{i}") for i in range(4)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(c.split()[0] for c in _OUTPUT.split(", "))])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = docs.select(F.col("doc_id").cast("long"), text, *(d.alias(f"draw{i}") for i, d in enumerate(draws(seed))))
    return rows.mapInArrow(run, f"doc_id long, {_OUTPUT}")


def restored(output: str = "output", form: str = "form") -> Column:
    """The exact text from which ``fill_in_middle`` made an output.

    Only its three markers stand in a transformed text, in a known order, so cutting there gives the parts.
    """
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col(output))
    )


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and ordered for fill-in-the-middle training, with checksums of the result and of the text rebuilt from it."""
    return fill_in_middle(documents(spark, folder)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(restored().cast("binary"), 256).alias("restored_sha256"),
    )

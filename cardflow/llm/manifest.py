"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves. Each source has a tree over its leaves by doc_id, and one more
tree over the sources' roots gives the dataset's. Trees are reduced by
superblocks of consecutive nodes, so a source with any share of the rows is
many groups: the digests of superblocks are the next, much shorter level. Once
the top is known, levels are walked back down. The nodes of a superblock and
the outer nodes on its way to the root are cogrouped, and one task finishes all
its proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import documents, saved

#: Nodes under one parent, and levels that a superblock reduces at once.
ARITY = 3
LEVELS = 8

_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "before array<string>, after array<string>"


def leaf(**changed: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's fields, each with its length in bytes, so that no two rows read alike."""

    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, _FIELDS)).cast("binary"), 256)


def numbered(rows: DataFrame, tree: str, order: list[str], job: str) -> DataFrame:
    """``rows``, written once, with ``place`` (from 0, in ``order``) and ``size`` within their ``tree``.

    Rows are sorted across tasks and counted by task and tree, so that no task has to hold a tree.
    """
    at = F.monotonically_increasing_id()
    keys = [tree, *order]
    dealt = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", at), job)
    dealt = dealt.withColumn("_task", F.shiftright("_at", 33))
    counts = dealt.groupBy(tree, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.expr(f"sum(_rows) OVER (PARTITION BY {tree} ORDER BY _task) - _rows")
    counts = counts.withColumn("_before", before).withColumn("size", F.expr(f"sum(_rows) OVER (PARTITION BY {tree})"))
    place = F.col("_before") + F.col("_at") - F.col("_first")
    return dealt.join(counts, [tree, "_task"]).withColumn("place", place).drop("_at", "_task", "_first", "_rows", "_before")


def _parent(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _levels(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """A superblock's nodes, level by level, up to its digest. A tree of ``size`` nodes ends where one remains."""
    out = [nodes]
    while size > 1 and len(out) <= levels:
        out.append([_parent(out[-1][i : i + ARITY]) for i in range(0, len(out[-1]), ARITY)])
        size = -(-size // ARITY)
    return out


def _ways(nodes: list[str], size: int, levels: int) -> Iterator[tuple[list[str], list[str]]]:
    """For each node, what stands before it and after it among its siblings, level by level."""
    steps = []
    for level in _levels(nodes, size, levels)[:-1]:
        runs = (level[i : i + ARITY] for i in range(0, len(level), ARITY))
        steps.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
    for i in range(len(nodes)):
        way = [level[i // ARITY**height] for height, level in enumerate(steps)]
        yield [before for before, _ in way], [after for _, after in way]


def folded(node: str, before: list[str], after: list[str]) -> str:
    """The root that ``node`` gives with the siblings on its way up."""
    return reduce(lambda x, step: _parent([step[0], x, step[1]]), zip(before, after), node)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {ARITY**levels}"))


def reduced(nodes: DataFrame, levels: int, job: str) -> list[DataFrame]:
    """Levels of superblocks over ``nodes`` (tree, place, size, digest), up to one node for each tree."""
    width = ARITY**levels

    def root(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        return pd.DataFrame({
            "tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // width, "size": -(-size // width),
            "digest": _levels(block["digest"].tolist(), size, levels)[-1],
        })

    out = [nodes]
    while (out[-1].agg(F.max("size")).first()[0] or 1) > 1:
        upper = _blocks(out[-1].select("tree", "place", "size", "digest"), levels).groupBy("tree", "block")
        out.append(saved(upper.applyInPandas(root, "tree string, place long, size long, digest string"), job))
    return out


def _with_ways(block: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The nodes of a superblock with their whole ways to the root; ``outer`` holds that of the superblock."""
    block = block.sort_values("place", ignore_index=True)
    above = outer.iloc[0]
    ways = _ways(block["digest"].tolist(), int(block["size"].iloc[0]), levels)
    block["before"], block["after"] = zip(*(([*a, *above["before"]], [*b, *above["after"]]) for a, b in ways))
    return block


def descended(lower: list[DataFrame], top: DataFrame, levels: int, job: str) -> DataFrame:
    """(tree, place, before, after): the ways of the first of the levels ``lower``, given those of the level above the last."""

    def ways(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        return _with_ways(block, outer, levels)[["tree", "place", "before", "after"]]

    for nodes in reversed(lower):
        blocks = _blocks(nodes.select("tree", "place", "size", "digest"), levels).groupBy("tree", "block")
        outer = top.withColumnRenamed("place", "block").groupBy("tree", "block")
        top = saved(blocks.cogroup(outer).applyInPandas(ways, f"tree string, place long, {_PATH}"), job)
    return top


def manifest(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) for every row of ``docs`` (the columns of documents).

    ``subroot`` is the root of the row's source, ``root`` that of the dataset.
    ``proof`` lists what stands beside the row's nodes on the way to the root,
    before and after each. ``received`` is the text to check against the manifest,
    by default ``text`` itself: its leaf is folded with the proof, and
    ``verified`` says whether that gives ``root``. Null fields differ from empty
    ones. Rows without source form the first tree, rows without doc_id are the
    first leaves, and rows that repeat a doc_id follow each other by their
    digests. Other columns are ignored. An empty table gives an empty result.
    """
    changed = F.lit(None).cast("string") if received is None else F.when(~received.eqNullSafe(F.col("text")), leaf(text=received))
    # "=" before each source leaves the empty text to rows without one, and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = numbered(docs.select(tree, F.col("doc_id").cast("long"), leaf().alias("digest"), changed.alias("changed")), "tree", ["doc_id", "digest"], "leaves")
    by_source = reduced(leaves, levels, "superblocks")
    subroots = by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("digest"))
    sources = saved(numbered(subroots, "tree", ["source"], "subroots"), "sources")
    whole = reduced(sources, levels, "sources")
    last = whole[-1].first()
    root = last["digest"] if last else ""
    start, none = F.lit(0).cast("long").alias("place"), F.array().cast("array<string>")
    top = whole[-1].select("tree", start, none.alias("before"), none.alias("after"))
    ways = descended(whole[:-1], top, levels, "ways").drop("tree").join(sources.select("place", "source", F.col("digest").alias("subroot")), "place")
    ways = saved(ways.select(F.col("source").alias("tree"), start, "before", "after", "subroot"), "ways")
    outer = descended(by_source[1:-1], ways.drop("subroot"), levels, "ways").withColumnRenamed("place", "block").join(ways.select("tree", "subroot"), "tree")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = _with_ways(block, outer, levels)
        back = [folded(*row) for row in zip(block["changed"].fillna(block["digest"]), block["before"], block["after"])]
        return pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": block["digest"], "subroot": outer["subroot"].iloc[0], "root": root,
            "proof": [[x for step in zip(a, b) for x in step] for a, b in zip(block["before"], block["after"])],
            "folded_root": back, "verified": [x == root for x in back],
        })

    # pandas would round large ids beside a null one, so they travel as text.
    blocks = _blocks(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), levels).groupBy("tree", "block")
    schema = "doc_id string, leaf string, subroot string, root string, proof array<string>, folded_root string, verified boolean"
    out = blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The digests and proof of every document, checked on texts of which half have lost their line breaks."""
    received = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest(documents(spark, folder), received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", "").cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified"
    )

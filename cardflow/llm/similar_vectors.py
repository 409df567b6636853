"""Near-duplicate embeddings: spherical k-means cells, then exact cosines within cells.

Centres are fitted in two levels: a few on a sample of all vectors, then those
of each part on a sample of it, so that the number of cells grows with the
number of vectors and each keeps about ``CELL_ROWS``. Every vector belongs to
the cell of its nearest centre and visits the next nearest ones. Blocks of a
cell are compared by matrix products. A pair is found where one of the two is
at home and the other at home or visiting, and counts once. No row is left out;
only which cells a vector visits is a matter of choice.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.shared import block_pairs, components, mapped_array, run_folder, runs, saved, write_array

#: Most vectors on which centres are fitted at once, vectors for each centre there, and vectors that a cell should have.
SAMPLE = 20_000
SAMPLE_ROWS = 50
CELL_ROWS = 1000
#: Cells in which a vector is compared, and parts in which these are looked for.
VISITS = 3
PARTS = 4
#: Rows of a cell that one task compares with as many others.
BLOCK_ROWS = 4096


def _scaled(x: np.ndarray) -> np.ndarray:
    """Unit vectors of rows that have a direction."""
    x = x / np.abs(x).max(axis=1)[:, None]
    return x / np.sqrt((x * x).sum(axis=1))[:, None] + 0.0


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length: places of vectors in ``column``, their values as given, and as unit vectors. Those without a direction are left out."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        given = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        top = np.abs(given.astype(np.float64)).max(axis=1)
        some = (top > 0) & (top < np.inf)  # NaN is neither
        if some.any():
            yield at[some], given[some], _scaled(given[some].astype(np.float64))


def digests(units: np.ndarray) -> np.ndarray:
    return np.array([hashlib.blake2b(u.tobytes(), digest_size=16).digest() for u in units], object)


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` unit centres of the unit vectors ``x``; an emptied cell keeps its centre."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.argmax(x @ centres.T, axis=1), x)
        norms = np.linalg.norm(sums, axis=1)
        centres[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centres


@dataclass
class Cells:
    """Centres of the parts by length of the vectors, and the files that hold those of each part's cells."""

    folder: str
    parts: dict[int, np.ndarray]
    files: dict[tuple[int, int], str]

    def centres(self, length: int, part: int) -> np.ndarray:
        """Those of a part's cells; that of the part if it has none of its own."""
        opened = self.__dict__.setdefault("_opened", {})
        if (length, part) not in opened:
            name = self.files.get((length, part))
            own = mapped_array(self.folder, name, np.dtype("<f8")).reshape(-1, length) if name else self.parts[length][part : part + 1]
            opened[length, part] = own
        return opened[length, part]

    def nearest(self, x: np.ndarray, visits: int) -> np.ndarray:
        """For each row its ``visits`` nearest cells, the nearest first; -1 where there are fewer."""
        length = x.shape[1]
        parts = self.parts[length]
        near = np.argsort(-(x @ parts.T), axis=1)[:, :PARTS]
        best, cell = np.full((len(x), visits), -2.0), np.full((len(x), visits), -1)
        for part in np.unique(near).tolist():
            rows = np.flatnonzero((near == part).any(axis=1))
            cosine = x[rows] @ self.centres(length, part).T
            numbers = (length << 40) + (part << 20) + np.arange(cosine.shape[1])
            both = np.concatenate([best[rows], cosine], axis=1)
            which = np.concatenate([cell[rows], np.broadcast_to(numbers, cosine.shape)], axis=1)
            order = np.argsort(-both, axis=1, kind="stable")[:, :visits]
            best[rows], cell[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(which, order, 1)
        return cell

    def all_in_reach(self, x: np.ndarray, least: float) -> list[np.ndarray]:
        """For each row all cells that can hold a vector of cosine ``least`` or more, its own first.

        A vector v of cell b has v.b - v.a <= |v - u| * |b - a| for any u of cell a.
        """
        length = x.shape[1]
        each = [self.centres(length, p) for p in range(len(self.parts[length]))]
        centres = np.concatenate(each)
        numbers = np.concatenate([(length << 40) + (p << 20) + np.arange(len(c)) for p, c in enumerate(each)])
        apart = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))
        cosine = x @ centres.T
        own = np.argmax(cosine, axis=1)
        reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
        inside = cosine[np.arange(len(x)), own][:, None] - cosine <= reach * apart[own] + 1e-9
        inside[np.arange(len(x)), own] = False
        return [np.concatenate([[numbers[a]], numbers[near]]) for a, near in zip(own, inside)]


def fit_cells(vectors: DataFrame) -> Cells:
    """Cells for ``vectors`` (embedding), fitted on samples of at most about ``SAMPLE`` vectors each."""
    folder = run_folder(vectors.sparkSession, "vector-cells")
    draw = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) / float(1 << 30)
    lengths = {r["length"]: r["count"] for r in vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count().collect()}
    parts = {}
    for length, n in lengths.items():
        sample = vectors.where((F.size("embedding") == length) & (draw <= SAMPLE / n)).select("embedding").toArrow().column(0).combine_chunks()
        x = np.concatenate([units for _, _, units in unit_vectors(sample)] or [np.eye(1, length)])
        parts[length] = spherical_kmeans(x, min(len(x), math.ceil(math.sqrt(n / CELL_ROWS))))
    cells = Cells(folder, parts, {})

    def part_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, x in unit_vectors(batch.column("embedding")):
                part, length = np.argmax(x @ parts[x.shape[1]].T, axis=1), np.full(len(x), x.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(part), batch.column("draw").take(pa.array(at)), pa.array([u.tobytes() for u in x])], ["length", "part", "draw", "unit"])

    placed = vectors.select("embedding", draw.alias("draw")).mapInArrow(part_of, "length long, part long, draw double, unit binary")
    sizes = placed.groupBy("length", "part").count()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["length", "part"]):
            length, part, n = (rows.column(c)[0].as_py() for c in ("length", "part", "count"))
            x = np.stack([np.frombuffer(u, np.float64) for u in rows.column("unit").to_pylist()])
            name = write_array(folder, spherical_kmeans(x, min(len(x), 1 + n // CELL_ROWS)))
            yield pa.RecordBatch.from_arrays([pa.array([length]), pa.array([part]), pa.array([name])], ["length", "part", "name"])

    # One row for each part, whose number grows with the square root of the vectors'.
    share = F.least(F.lit(SAMPLE), F.greatest(F.lit(1000), SAMPLE_ROWS * F.col("count") / CELL_ROWS)) / F.col("count")
    sampled = placed.join(F.broadcast(sizes), ["length", "part"]).where(F.col("draw") <= share).select("length", "part", "count", "unit")
    fitted = sampled.repartition("length", "part").sortWithinPartitions("length", "part", "unit").mapInArrow(fit, "length long, part long, name string")
    cells.files = {(r["length"], r["part"]): r["name"] for r in fitted.collect()}
    return cells


def _tile_links(x: np.ndarray, own: np.ndarray, low: int, high: int, copies: np.ndarray, cell: int, visited: np.ndarray, least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Linked vectors of each row that this tile of ``cell`` shows, and links that connect what is linked.

    ``visited`` has the cells of each row, its home first.
    """
    home = visited[:, 0]
    here = home == cell
    count = np.zeros(len(x), np.int64)
    label = np.arange(len(x))
    links = []
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    for i in range(0, len(left), 512):
        some = left[i : i + 512]
        near = x[some] @ x[right].T >= least
        near &= (some[:, None] != right[None, :]) & (here[some][:, None] | here[right][None, :])
        # Of two cells in which a pair can meet, the one of the smaller number counts it.
        a, b = np.nonzero(near & (here[some][:, None] != here[right][None, :]))
        host, guest = np.where(here[some[a]], some[a], right[b]), np.where(here[some[a]], right[b], some[a])
        twice = (home[guest] < cell) & (visited[host] == home[guest][:, None]).any(axis=1)
        near[a[twice], b[twice]] = False
        count[some] += near @ copies[right]
        if low != high:
            count[right] += copies[some] @ near
        for row in np.flatnonzero(near.any(axis=1)):
            one = some[row]
            others = right[near[row]]
            for other in others[np.unique(label[others], return_index=True)[1]]:
                if label[other] != label[one]:
                    links.append((int(one), int(other)))
                    label[label == label[other]] = label[one]
    return count, links


def similar_vectors(vectors: DataFrame, least: float = 0.95, visits: int | None = VISITS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding), which is read several times.

    Rows are linked if the cosine of their vectors is at least ``least``; one
    row of each component, that of the smallest vec_id, is kept. A vector is
    compared in its ``visits`` nearest cells, which may miss a few links; with
    None it is compared wherever a link is possible, which misses none and costs
    far more. Vectors that are null, zero, or hold null or non-finite numbers
    have no links, and vectors of different lengths are never linked. Rows that
    repeat a vec_id count each by its own vector. Other columns are ignored.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.when(~F.exists("embedding", lambda x: x.isNull()), F.col("embedding")).alias("embedding"))
    kind = "<f4" if given.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    if kind == "<f8":
        given = given.withColumn("embedding", F.col("embedding").cast("array<double>"))
    cells = fit_cells(given)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.full(batch.num_rows, None, object)
            for at, _, x in unit_vectors(batch.column("embedding")):
                nodes[at] = digests(x)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nodes, pa.binary())], ["vec_id", "node"])

    rows = saved(given.mapInArrow(name, "vec_id long, node binary"), "vector-nodes")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, x in unit_vectors(batch.column("embedding")):
                # Equal vectors are one row with a count from here on.
                nodes, first, copies = np.unique(digests(x), return_index=True, return_counts=True)
                x = x[first]
                visited = [v[v >= 0] for v in cells.nearest(x, visits)] if visits else cells.all_in_reach(x, least)
                row = np.repeat(np.arange(len(x)), [len(v) for v in visited])
                lists = pa.array(visited, pa.list_(pa.int64()))
                whole = pa.array([v.tobytes() for v in values[first].astype(kind)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(visited)), *(c.take(pa.array(row)) for c in (pa.array(nodes, pa.binary()), pa.array(copies), lists, whole))],
                    ["cell", "node", "copies", "visited", "vector"],
                )

    placed = given.select("embedding").mapInArrow(place, "cell long, node binary, copies long, visited array<long>, vector binary")
    large = saved(placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("long").alias("blocks")).where("blocks > 1"), "large-cells")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["cell", "low", "high"]):
            nodes, first, same = np.unique(tile.column("node").to_numpy(), return_index=True, return_inverse=True)
            copies = np.bincount(same, tile.column("copies").to_numpy()).astype(np.int64)
            tile = tile.take(pa.array(first))
            visited = tile.column("visited").to_pylist()
            most = max(map(len, visited))
            count, links = _tile_links(
                _scaled(np.stack([np.frombuffer(v, kind) for v in tile.column("vector").to_pylist()]).astype(np.float64)), tile.column("own").to_numpy(),
                tile.column("low")[0].as_py(), tile.column("high")[0].as_py(), copies, tile.column("cell")[0].as_py(),
                np.array([v + [-1] * (most - len(v)) for v in visited]), least,
            )
            counted = np.flatnonzero(count)
            a = [*nodes[counted], *(nodes[i] for i, _ in links)]
            b = [*[None] * len(counted), *(nodes[j] for _, j in links)]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array([*count[counted].tolist(), *[0] * len(links)], pa.int64())], ["a", "b", "n"])

    blocks = placed.join(large, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)).cast("long"))
    found = saved(
        block_pairs(blocks, "node", "blocks")
        .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high").mapInArrow(meet, "a binary, b binary, n long"), "vector-links"
    )
    # A class of equal vectors is named by its smallest vec_id first, so that the smallest name of a component holds its id.
    label = F.struct(F.col("vec_id").isNull().alias("none"), "vec_id", "node")
    classes = saved(rows.where("node IS NOT NULL").groupBy("node").agg(F.min(label).alias("label"), F.count("*").alias("copies")), "vector-classes")
    names = classes.select("node", "label")
    links = found.where("b IS NOT NULL").join(names.toDF("a", "left"), "a").join(names.toDF("b", "right"), "b").select(F.col("left").alias("a"), F.col("right").alias("b"))
    groups = components(links).select(F.col("node.node").alias("node"), F.col("component.vec_id").alias("group"))
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    labels = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "label.vec_id").alias("component_id")
    )
    return rows.join(labels, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

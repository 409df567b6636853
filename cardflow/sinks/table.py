"""The stored transaction table and its rejects table, as Parquet folders.

Layout: ``<root>/load_id=<load>/chunk_start=<yyyy-MM-dd>/part-*.parquet``.
``load_id`` names the load or micro-batch that wrote a row. A retried load
looks into its own folder and writes only what is missing, which makes appends
replay-safe without deleting anything. ``chunk_start`` is the 7-day chunk of
``date`` (1970-01-01 starts a chunk), so a time-range scan prunes whole folders.
Within a chunk rows are sorted by ``client_id`` then ``merchant_id``, so Parquet
row-group statistics skip most of a chunk for client and merchant lookups.

Compaction copies finished loads into a version with fewer files and notes
which ones it holds. Readers take the live version and all loads that it does
not hold, so rows that arrive at any moment are read once. Loads stay where
they are; a stream or a catalog table over the root never sees a version.

An append writes rows first and their ids to the id index after. The file
``_PENDING`` names the load in between; whoever probes for taken ids next
indexes what an interrupted load left, so no id is ever stored twice. Appends
to one table run one after another.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.timefn import chunk_start
from cardflow.schema import CHUNK_DAYS, TABLE_COLUMNS, TABLE_SCHEMA
from cardflow.sinks.versions import current_version, read_note, write_note

LOAD_ID = "load_id"
CHUNK = "chunk_start"
ID_BLOCK = "id_block"
PENDING = "_PENDING"
HELD = "_LOADS"

# Loads of at most so many rows touch about as many chunks as larger ones, so
# the time to write them is that of creating files.
SMALL_LOAD = 100_000

# Ids per block of the id index; transaction ids mostly grow with time, so a
# micro-batch's ids fall into a few blocks.
ID_BLOCK_SIZE = 1 << 20

STORED_FILE_SCHEMA = T.StructType(
    list(TABLE_SCHEMA.fields)
    + [T.StructField(LOAD_ID, T.StringType()), T.StructField(CHUNK, T.DateType())]
)


def id_block(name: str) -> Column:
    """Block of the id index that holds an id."""
    return F.floor(F.col(name) / ID_BLOCK_SIZE)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_data(spark: SparkSession, path: str) -> bool:
    return _exists(spark, f"{path}/_SUCCESS") or (_exists(spark, path) and has_parquet(spark, path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` has finished."""
    return _exists(spark, f"{path}/_SUCCESS")


def complete_folder(spark: SparkSession, parent: str) -> str | None:
    """A folder in ``parent`` to which a Spark write has finished."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return f"{parent}/{found[0].getPath().getParent().getName()}" if found else None


def has_parquet(spark: SparkSession, path: str) -> bool:
    """Whether any Parquet file lies under ``path`` (a recursive listing)."""
    if not _exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def clustered(df: DataFrame, width_days: int = CHUNK_DAYS, small: bool = False) -> DataFrame:
    """Add ``chunk_start`` and lay rows out for chunk-partitioned writes.

    ``rebalance`` hash-partitions on the chunk but lets adaptive execution
    split a hot chunk over several tasks and merge small ones, so one busy
    week cannot stall the write. The chunks of a ``small`` load are spread over
    all cores instead: merged, they would be written one after another.
    """
    out = df.withColumn(CHUNK, chunk_start("date", width_days))
    dealt = out.repartition(df.sparkSession.sparkContext.defaultParallelism, CHUNK) if small else out.hint("rebalance", CHUNK)
    return dealt.sortWithinPartitions(CHUNK, "client_id", "merchant_id", "date")


@dataclass
class TransactionTable:
    """The stored table under ``root``."""

    spark: SparkSession
    root: str
    width_days: int = CHUNK_DAYS

    def live(self) -> str:
        """Folder of the live version; the root before the first compaction (see ``cardflow.sinks.versions``)."""
        return current_version(self.spark, self.root)

    def load_path(self, load_id: str) -> str:
        return f"{self.root}/{LOAD_ID}={quote(load_id, safe='')}"

    def loads(self, finished: bool = False) -> list[str]:
        """Folder names of all loads, or of those whose first write has ended."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{LOAD_ID}=*{'/_SUCCESS' if finished else ''}")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted((f.getPath().getParent() if finished else f.getPath()).getName() for f in found or [])

    def exists(self) -> bool:
        return bool(self.loads())

    def live_paths(self) -> tuple[str | None, list[str]]:
        """The live version, if there is one, and the loads that it does not hold."""
        version = self.live()
        if version == self.root:
            return None, self.loads()
        held = set(json.loads(read_note(self.spark, version, HELD)))
        return version, [x for x in self.loads() if x not in held]

    def parts(self) -> list[DataFrame]:
        """The files that readers of the table read: those of the live version, and of later loads."""
        version, loads = self.live_paths()
        reader = self.spark.read.schema(STORED_FILE_SCHEMA)
        found = [reader.parquet(version)] if version else []
        if loads:
            found.append(reader.option("basePath", self.root).parquet(*(f"{self.root}/{x}" for x in loads)))
        return found

    def read_files(self) -> DataFrame:
        """All columns on disk: the 14 table columns, ``load_id`` and ``chunk_start``."""
        return reduce(DataFrame.unionByName, self.parts() or [self.spark.createDataFrame([], STORED_FILE_SCHEMA)])

    def read(self) -> DataFrame:
        """The 14 table columns plus ``chunk_start``."""
        return self.read_files().select(*TABLE_COLUMNS, CHUNK)

    def register(self, name: str) -> None:
        """Register the table in the session catalog as ``name``, partitioned by load and chunk."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_FILE_SCHEMA.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY ({LOAD_ID}, {CHUNK}) "
            f"LOCATION '{self.root}'"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {name}")

    def rows_of_load(self, load_id: str) -> DataFrame:
        """The rows that ``load_id`` has written, from its own folder."""
        if not has_parquet(self.spark, self.load_path(load_id)):
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return self.spark.read.schema(STORED_FILE_SCHEMA).parquet(self.load_path(load_id)).select(*TABLE_COLUMNS)

    @property
    def id_index(self) -> str:
        """Folder of the id index: (id, load_id) partitioned by id block, sorted by id."""
        return f"{self.root}/_ids"

    def ids_near(self, candidates: DataFrame) -> DataFrame:
        """Stored (id, load_id) in the id blocks of ``candidates`` (a DataFrame with ``id``).

        The blocks become a partition filter, so only their folders of the
        index are listed and read. 32-bit ids make at most 4096 blocks.
        """
        blocks = candidates.select(id_block("id").alias(ID_BLOCK)).distinct()
        return self.ids_in_blocks([r[0] for r in blocks.collect()])

    def ids_in_blocks(self, blocks: Sequence[int]) -> DataFrame:
        """Stored (id, load_id) in the given id blocks."""
        self.finish_interrupted()
        if not has_data(self.spark, self.id_index):
            return self.spark.createDataFrame([], f"id int, {LOAD_ID} string")
        index = self.spark.read.schema(f"id int, {LOAD_ID} string, {ID_BLOCK} long").parquet(self.id_index)
        return index.where(F.col(ID_BLOCK).isin(list(blocks))).select("id", LOAD_ID)

    def append(self, rows: DataFrame, load_id: str, count: int | None = None) -> None:
        """Append table rows (14 columns) written by ``load_id``, then their ids to the index.

        ``count`` is about how many rows there are, if known.
        """
        out = rows.select(*TABLE_COLUMNS)
        write_note(self.spark, self.root, PENDING, load_id)
        clustered(out, self.width_days, count is not None and count <= SMALL_LOAD).write.mode("append").partitionBy(CHUNK).parquet(self.load_path(load_id))
        self._index(out.withColumn(LOAD_ID, F.lit(load_id)))
        write_note(self.spark, self.root, PENDING, "")

    def finish_interrupted(self) -> None:
        """Index the stored rows of a load that stopped before it had indexed them all."""
        load_id = read_note(self.spark, self.root, PENDING)
        if not load_id:
            return
        rows = self.rows_of_load(load_id).withColumn(LOAD_ID, F.lit(load_id))
        if has_data(self.spark, self.id_index):
            indexed = self.spark.read.parquet(self.id_index).where(F.col(LOAD_ID) == load_id).select("id")
            rows = rows.join(indexed, "id", "left_anti")
        self._index(rows)
        write_note(self.spark, self.root, PENDING, "")

    def _index(self, rows: DataFrame) -> None:
        (
            rows.select("id", LOAD_ID)
            .withColumn(ID_BLOCK, id_block("id"))
            .repartition(ID_BLOCK)
            .sortWithinPartitions("id")
            .write.mode("append")
            .partitionBy(ID_BLOCK)
            .parquet(self.id_index)
        )


@dataclass
class RejectsTable:
    """Rejected input rows with their original text and violation codes."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        return has_data(self.spark, self.root)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def append(self, rejects: DataFrame, load_id: str, resumed: bool = True) -> None:
        """Append rejects of ``load_id``.

        If an earlier attempt may have written some (``resumed``), only those
        that are missing are added. Rows are told apart by all columns but the
        time of rejection, and equal ones by number.
        """
        rejects = rejects.withColumn(LOAD_ID, F.lit(load_id))
        if resumed and self.exists():
            same = [c for c in rejects.columns if c != "rejected_at"]

            def numbered(df: DataFrame) -> DataFrame:
                return df.withColumn("_row", F.xxhash64(*same)).withColumn(
                    "_copy", F.row_number().over(Window.partitionBy("_row").orderBy("rejected_at"))
                )

            written = numbered(self.read().where(F.col(LOAD_ID) == load_id)).select("_row", "_copy")
            rejects = numbered(rejects).join(written, ["_row", "_copy"], "left_anti").drop("_row", "_copy")
        rejects.write.mode("append").parquet(self.root)

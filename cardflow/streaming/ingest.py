"""Topic ingest: decode, enrich, validate and append each new transaction once.

``readStream`` (Kafka or the offline topic) -> ``foreachBatch``. Each
micro-batch is decided as a whole: messages are decoded and checked against
the table's rules, and ids are decided against the stored table and earlier
messages, first arrival by (partition, offset) winning. Kept rows are
appended to the time-partitioned table and everything else is quarantined
with payload, partition, offset and codes; a per-batch log records what was
read, stored and rejected.

Replay safety: every written row carries ``load_id = <stream>-<batch>``. A
replayed batch treats rows already written under its own ``load_id`` as its
own output (neither duplicates nor written twice), writes rejects and the
log only if they are not there yet, and a batch whose log entry exists is
skipped outright. So a batch written twice, or a half-written batch retried,
leaves table and rejects unchanged.

Scale: the stored table is probed with the batch's distinct ids only. The
probe reads one column and joins it against the batch ids, broadcast when
their number is below a checked limit and shuffled otherwise, so the big
side never shuffles for a bounded batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.messages import decode_messages
from cardflow.operators.constraints import BROADCAST_ID_LIMIT
from cardflow.operators.message_rules import decide_messages
from cardflow.operators.normalize import enrich
from cardflow.schema import INT_MAX, INT_MIN
from cardflow.sinks.table import LOAD_ID, RejectsTable, TransactionTable, has_data, id_block
from cardflow.sinks.versions import begun_before

TRIGGER_INTERVAL = "5 seconds"

# Messages of a micro-batch that one task decides.
SMALL_BATCH = 10_000


def probe_taken_ids(candidates: DataFrame, taken: DataFrame, n_candidates: int) -> DataFrame:
    """Ids of ``taken`` that occur among ``candidates`` (both one ``id`` column).

    The candidate ids are broadcast when ``n_candidates`` is below
    ``BROADCAST_ID_LIMIT``; beyond it both sides shuffle on ``id``.
    """
    cand = candidates.select(F.col("id").cast("long").alias("id")).where("id is not null").distinct()
    big = taken.select(F.col("id").cast("long").alias("id"))
    side = F.broadcast(cand) if n_candidates <= BROADCAST_ID_LIMIT else cand
    return big.join(side, "id", "left_semi")


@dataclass
class BatchLog:
    """One row per finished micro-batch: read, stored and rejected counts."""

    spark: SparkSession
    root: str

    def done(self, load_id: str) -> bool:
        if not has_data(self.spark, self.root):
            return False
        return bool(self.spark.read.parquet(self.root).where(F.col(LOAD_ID) == load_id).limit(1).count())

    def record(self, batch_id: int, load_id: str, read: int, stored: int, rejected: int, status: str = "written") -> None:
        counts = {"messages_read": read, "rows_stored": stored, "rows_rejected": rejected}
        row = self.spark.range(1, numPartitions=1).select(
            F.lit(int(batch_id)).cast("long").alias("batch_id"), F.lit(load_id).alias(LOAD_ID),
            *[F.lit(int(n)).cast("long").alias(name) for name, n in counts.items()], F.lit(status).alias("status"),
        )
        row.write.mode("append").parquet(self.root)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def begin_attempt(self, load_id: str) -> bool:
        """Mark that a batch is being written; True if an earlier attempt began it."""
        return begun_before(self.spark, self.root, load_id)


@dataclass
class TopicIngest:
    """Ingest topic micro-batches into ``table``; rejects into ``rejects``.

    ``earlier``: transactions stored before this table existed (ids taken).
    ``now``: fixed processing time, or None for the wall clock at each batch.
    ``mirrors``: further sinks (e.g. a JDBC table) handed each batch's stored
    rows; each must skip ids it already holds, so a retry is harmless.
    ``on_error``: "raise" stops the query so a restart retries the batch;
    "skip" records the batch id as skipped and goes on.
    """

    spark: SparkSession
    table: TransactionTable
    rejects: RejectsTable
    log: BatchLog
    earlier: DataFrame | None = None
    now: dt.datetime | None = None
    on_error: str = "raise"
    stream_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    sink_hook: Callable[[str, int], None] | None = None
    mirrors: list = field(default_factory=list)

    def load_id(self, batch_id: int) -> str:
        return f"{self.stream_id}-{batch_id}"

    def _taken(self, load_id: str, blocks: list[int]) -> DataFrame:
        """Ids already stored that could collide with ids of the given blocks.

        The table's ids come from these blocks of its id index; rows this same
        batch wrote in an earlier attempt are its own.
        """
        taken = self.table.ids_in_blocks(blocks).where(F.col(LOAD_ID) != load_id).select("id")
        if self.earlier is not None:
            taken = taken.unionByName(self.earlier.select("id"))
        return taken

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        load_id = self.load_id(batch_id)
        resumed = self.log.begin_attempt(load_id)
        if resumed and self.log.done(load_id):
            return
        try:
            self._write_batch(batch, batch_id, load_id, resumed)
        except Exception:
            if self.on_error != "skip":
                raise
            # What was written before the failure stays, and the log says how much that is.
            stored = self.table.rows_of_load(load_id).count()
            rejected = self.rejects.read().where(F.col(LOAD_ID) == load_id).count() if self.rejects.exists() else 0
            self.log.record(batch_id, load_id, batch.count(), stored, rejected, status="skipped")

    def _write_batch(self, batch: DataFrame, batch_id: int, load_id: str, resumed: bool) -> None:
        now = self.now or dt.datetime.now(dt.timezone.utc)
        decoded = decode_messages(batch.select("partition", "offset", "value"), keep=("partition", "offset", "value"))
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        decided = None
        try:
            usable = F.when(F.col("id").between(INT_MIN, INT_MAX), id_block("id"))
            sizes = decoded.agg(F.count(F.lit(1)).alias("n"), F.count("id").alias("ids"), F.collect_set(usable).alias("blocks")).first()
            taken = probe_taken_ids(decoded, self._taken(load_id, sizes["blocks"]), sizes["ids"])
            # One task decides a small batch sooner than a shuffle begins.
            messages = decoded.coalesce(1) if sizes["n"] <= SMALL_BATCH else decoded
            decided = decide_messages(messages, taken, keep=("partition", "offset", "value"))
            decided = decided.persist(StorageLevel.MEMORY_AND_DISK)
            outcome = decided.agg(F.count(F.when(F.col("kept"), 1)).alias("stored"), F.count(F.lit(1)).alias("n")).first()
            new_rows = enrich(decided.where("kept"), now)
            if resumed:
                own = self.table.rows_of_load(load_id).select("id")
                new_rows = new_rows.join(own, "id", "left_anti")
            rejected = decided.where(~F.col("kept")).select(
                "partition", "offset", F.col("value").alias("payload"), "violations",
                F.lit(now).cast("timestamp").alias("rejected_at"),
            )
            self.rejects.append(rejected, load_id, resumed)
            self.table.append(new_rows, load_id, outcome["stored"])
            if self.sink_hook:
                self.sink_hook("after_table_write", batch_id)
            for sink in self.mirrors:
                sink.append(self.table.rows_of_load(load_id))
            self.log.record(batch_id, load_id, sizes["n"], outcome["stored"], outcome["n"] - outcome["stored"])
        finally:
            if decided is not None:
                decided.unpersist()
            decoded.unpersist()

    def start(
        self,
        source: DataFrame,
        checkpoint: str,
        trigger: dict | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the ingest; ``trigger`` defaults to 5-second micro-batches.

        The stream id (which qualifies batch ids in ``load_id``) is derived
        from the checkpoint, so a restart on the same checkpoint recognises
        its own earlier output and a new checkpoint never collides with it.
        """
        self.stream_id = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
        writer = (
            source.writeStream.foreachBatch(self.process_batch)
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
        )
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
        return writer.start()


class StreamFailed(RuntimeError):
    """A streaming query stopped with an error; its checkpoint allows a restart."""


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; raise ``StreamFailed`` if it failed."""
    try:
        query.awaitTermination()
    except Exception as exc:
        raise StreamFailed(str(exc)) from exc
    if query.exception() is not None:
        raise StreamFailed(str(query.exception()))
    return query

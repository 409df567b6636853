"""Topic jobs: decoding, the streaming ingest and reports over the topic.

Each function takes a session and the folder holding the feed's tables. The
topic table is first placed in an offline topic folder (Kafka-shaped
segment files) under a fresh run folder, and the ingest streams from there
exactly as it would from Kafka.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.messages import decode_messages as decode
from cardflow.functions.timefn import calendar_fields as calendar, epoch_seconds
from cardflow.operators.message_rules import decide_messages
from cardflow.operators.sequences import prior_max
from cardflow.schema import DUPLICATE_ID, TABLE_COLUMNS
from cardflow.session import new_run_dir
from cardflow.sinks.table import LOAD_ID, RejectsTable, TransactionTable
from cardflow.sources import tables as S
from cardflow.sources.topic import read_topic_stream, segments_per_batch, write_topic
from cardflow.streaming.ingest import BatchLog, StreamFailed, TopicIngest, run_to_end

# Messages per segment file of the offline topic, and per micro-batch where a
# job bounds its batches.
MAX_BATCH_MESSAGES = 1000

# Micro-batches the restart and error-policy runs cut the topic into, at least.
# A large topic has many segments, and a batch takes its share of them, so that
# all cores have work.
RESTART_DEMO_BATCHES = 4

# Offsets per block when scanning a topic partition in order.
OFFSET_BLOCK = 1_000_000


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the ten fields, with corrupt/missing flags."""
    return decode(S.messages(spark, folder))


def calendar_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, weekday and month of each decoded message's wall-clock date."""
    d = decode(S.messages(spark, folder)).where(F.col("date").isNotNull())
    return d.select("partition", "offset", "date", *calendar("date"))


class IngestRun:
    """One ingest of a folder's topic into a fresh table, with its paths."""

    def __init__(self, spark: SparkSession, folder: str, job: str, now: dt.datetime | None = S.DEFAULT_NOW,
                 on_error: str = "raise", run_dir: str | None = None):
        self.spark = spark
        self.folder = folder
        self.dir = run_dir or new_run_dir(spark, job)
        self.topic_dir = f"{self.dir}/topic"
        self.checkpoint = f"{self.dir}/checkpoint"
        self.table = TransactionTable(spark, f"{self.dir}/transactions")
        self.rejects = RejectsTable(spark, f"{self.dir}/rejects")
        self.log = BatchLog(spark, f"{self.dir}/batch_log")
        self.ingest = TopicIngest(
            spark, self.table, self.rejects, self.log, earlier=S.stored(spark, folder), now=now, on_error=on_error
        )

    def stage_topic(self, messages_per_file: int | None = None, files: int | None = None) -> None:
        """Place the topic in the offline topic folder, cut into segment files.

        ``messages_per_file`` bounds each segment; ``files`` asks for at least
        that many segments instead.
        """
        topic = S.messages(self.spark, self.folder)
        if files:
            messages_per_file = max(1, -(-topic.count() // files))
        write_topic(topic, self.topic_dir, messages_per_file)

    def run(self, max_files_per_trigger: int | None = None, ingest: TopicIngest | None = None) -> None:
        source = read_topic_stream(self.spark, self.topic_dir, max_files_per_trigger)
        q = (ingest or self.ingest).start(source, self.checkpoint, trigger={"availableNow": True})
        run_to_end(q)

    def stored(self) -> DataFrame:
        return self.table.read().select(*TABLE_COLUMNS)


def stream_ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole topic into a fresh table; the rows it stored."""
    run = IngestRun(spark, folder, "stream_ingest_messages")
    run.stage_topic()
    run.run()
    return run.stored()


def micro_batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest in micro-batches of at most 1,000 messages; per batch read/stored/rejected."""
    run = IngestRun(spark, folder, "micro_batch_row_counts")
    run.stage_topic(MAX_BATCH_MESSAGES)
    run.run(max_files_per_trigger=1)
    return run.log.read().select("batch_id", "messages_read", "rows_stored", "rows_rejected")


class _Interrupt(RuntimeError):
    pass


def stream_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, die midway through writing a batch, restart twice; all rows stored.

    The topic is cut into four micro-batches or a few more. The first run is
    interrupted after the table write of its third batch and before that
    batch's log; the restart on the same checkpoint replays it, and a further
    restart finds nothing new.
    """
    run = IngestRun(spark, folder, "stream_restart_recovery")
    run.stage_topic(files=RESTART_DEMO_BATCHES)
    segments = segments_per_batch(spark, run.topic_dir, RESTART_DEMO_BATCHES)

    def die_mid_batch(step: str, batch_id: int) -> None:
        if step == "after_table_write" and batch_id == 2:
            raise _Interrupt("interrupted while writing a batch")

    run.ingest.sink_hook = die_mid_batch
    try:
        run.run(segments)
    except StreamFailed:
        pass
    run.ingest.sink_hook = None
    run.run(segments)
    run.run(segments)
    return run.stored()


def stream_batch_error_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Both sink-failure policies on the same failing batch, side by side.

    ``raise``: the failure stops the query; a restart on the checkpoint
    retries the batch and completes. ``skip``: the batch is recorded as
    skipped and the stream continues. One row per (policy, batch): status
    and rows stored.
    """
    out = []
    for policy in ("raise", "skip"):
        run = IngestRun(spark, folder, f"stream_batch_error_policy_{policy}", on_error=policy)
        run.stage_topic(files=RESTART_DEMO_BATCHES)
        segments = segments_per_batch(spark, run.topic_dir, RESTART_DEMO_BATCHES)
        failed = {"done": False}

        def sink_fails_once(step: str, batch_id: int) -> None:
            if step == "after_table_write" and batch_id == 1 and not failed["done"]:
                failed["done"] = True
                raise IOError("sink unavailable")

        run.ingest.sink_hook = sink_fails_once
        try:
            run.run(segments)
            stopped = False
        except StreamFailed:
            stopped = True
        if stopped:
            run.run(segments)
        log = run.log.read().select(
            F.lit(policy).alias("policy"), "batch_id", "status", "messages_read", "rows_stored", "rows_rejected",
            F.lit(stopped).alias("query_stopped"),
        )
        out.append(log)
    return out[0].unionByName(out[1])


def _decided(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest's decisions with the whole topic as one micro-batch (nothing written)."""
    d = decode(S.messages(spark, folder), keep=("partition", "offset", "value"))
    d = d.withColumn("message_id", F.col("id"))
    return decide_messages(d, S.stored(spark, folder), keep=("partition", "offset", "message_id"))


def topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: every message either stored or rejected."""
    j = _decided(spark, folder)
    only_dup = F.col("violations") == F.array(F.lit(DUPLICATE_ID))
    return j.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("kept"), 1)).alias("stored"),
        F.count(F.when(~F.col("kept"), 1)).alias("rejected"),
        F.count(F.when(~F.col("kept") & only_dup, 1)).alias("duplicates"),
        F.min(F.when(F.col("kept"), F.col("offset"))).alias("min_offset"),
        F.max(F.when(F.col("kept"), F.col("offset"))).alias("max_offset"),
    )


def message_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages counted under each of their reasons."""
    j = _decided(spark, folder).where(~F.col("kept"))
    e = j.select("message_id", F.explode("violations").alias("reason"))
    return e.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("message_id").alias("distinct_ids"),
    )


def repeated_payloads_per_partition(topic: DataFrame) -> DataFrame:
    """Per partition, messages whose exact payload bytes appeared at a lower offset.

    Offsets are unique within a partition, so per (payload, partition) one
    message sits at that group's lowest offset; across partitions only the
    group holding the payload's lowest offset keeps that message as a first
    sighting. One partial aggregation per (payload, partition) and a window
    over at most one row per topic partition per payload: no message is
    joined back, so a payload repeated millions of times costs one row per
    task.
    """
    groups = topic.where(F.col("value").isNotNull()).groupBy("value", "partition").agg(
        F.min("offset").alias("_m"), F.count(F.lit(1)).alias("_n")
    )
    first = F.min("_m").over(Window.partitionBy("value"))
    groups = groups.withColumn("_dups", F.col("_n") - F.when(F.col("_m") == first, 1).otherwise(0))
    return groups.groupBy("partition").agg(F.sum("_dups").cast("long").alias("duplicate_payloads"))


def message_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: counts, offset span and gaps, bad and repeated payloads, broker times."""
    m = S.messages(spark, folder)
    d = decode(m, keep=("partition", "offset", "timestamp"))
    agg = d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("corrupt") | F.col("payload_missing"), 1)).alias("bad_payloads"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    agg = agg.join(repeated_payloads_per_partition(m), "partition", "left")
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")
    return agg.select(
        "partition", "messages", "min_offset", "max_offset", gaps.alias("offset_gaps"),
        "bad_payloads", F.coalesce("duplicate_payloads", F.lit(0)).cast("long").alias("duplicate_payloads"),
        "first_timestamp", "last_timestamp",
    )


def late_arrival_report(spark: SparkSession, folder: str, lag_seconds: int = 86400) -> DataFrame:
    """Messages dated more than ``lag_seconds`` before what their partition already delivered."""
    d = decode(S.messages(spark, folder)).where(F.col("date").isNotNull()).select("partition", "offset", "id", "date")
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    d = prior_max(d, ["partition"], block, ["offset"], "date", "max_prior_date")
    lag = epoch_seconds("max_prior_date") - epoch_seconds("date")
    return d.where(lag > lag_seconds).select(
        "partition", "offset", "id", "date", "max_prior_date", lag.alias("lag_seconds")
    )


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids occurring more than once across stored table, CSV exports and topic."""
    from cardflow.plans.csv_jobs import normalise_csv_records

    keys = ["date", "amount", "client_id", "card_id", "merchant_id"]
    stored = S.stored(spark, folder).select(
        F.col("id").cast("long").alias("id"), *keys, F.lit("stored").alias("src")
    )
    csv = normalise_csv_records(spark, folder).where(F.col("id").isNotNull()).select(
        F.col("id").cast("long").alias("id"), *keys, F.lit("csv").alias("src")
    )
    msg = decode(S.messages(spark, folder)).where(F.col("id").between(-2147483648, 2147483647))
    # Amounts too large for the table still differ from one another, and from none.
    cents = F.when(~F.isnan("amount"), F.round(F.col("amount").try_cast("decimal(38,18)"), 2))
    msg = msg.select("id", "date", cents.alias("amount"), "client_id", "card_id", "merchant_id", F.lit("message").alias("src"))
    occ = stored.unionByName(csv).unionByName(msg)
    agg = occ.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("src") == "stored").alias("in_stored"),
        F.count(F.when(F.col("src") == "csv", 1)).alias("csv_rows"),
        F.count(F.when(F.col("src") == "message", 1)).alias("message_rows"),
        (F.min(F.struct(*keys)) != F.max(F.struct(*keys))).alias("conflicting"),
    )
    return agg.where("_n >= 2").select("id", "in_stored", "csv_rows", "message_rows", "conflicting")


def jdbc_sink_append(spark: SparkSession, folder: str, url: str | None = None, table: str = "transactions",
                     user: str | None = None, password: str | None = None, driver: str | None = None,
                     now: dt.datetime | None = S.DEFAULT_NOW) -> DataFrame:
    """Stream the topic into the table and mirror each batch over JDBC; the JDBC table read back.

    Without a URL an embedded in-memory Derby database private to this
    process is used (no server is started).
    """
    import uuid

    from cardflow.sinks.jdbc import JdbcTable

    if url is None:
        url = f"jdbc:derby:memory:cardflow_{uuid.uuid4().hex[:12]};create=true"
        driver = driver or "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    target = JdbcTable(spark, url, table, user, password, driver)
    target.create_if_absent()
    run = IngestRun(spark, folder, "jdbc_sink_append", now=now)
    run.ingest.mirrors.append(target)
    run.stage_topic(MAX_BATCH_MESSAGES * 2)
    run.run(max_files_per_trigger=1)
    return target.read()

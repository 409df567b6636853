"""Alerts for late messages, with running state for each topic partition.

The state is two numbers: the greatest event time that a partition has
delivered, and how many late messages it had. A micro-batch's messages of a
partition are judged together, in order of their offsets, so the alerts do not
depend on how the stream is cut. Only offset, id and event time reach the
state's tasks, and the source's limit for a micro-batch bounds their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cardflow.functions.timefn import epoch_micros, from_epoch_micros

ALERT_SCHEMA = "partition int, offset bigint, id bigint, date timestamp_ntz, max_prior_date timestamp_ntz, lag_seconds bigint, late_so_far bigint"


class LateMessages(StatefulProcessor):
    def __init__(self, lag_micros: int):
        self.lag = lag_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "latest long, late long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows).sort_values("offset")
        at = new["at"].to_numpy()
        # The first message of a partition has none before it and is compared with itself.
        latest, late = self.seen.get() if self.seen.exists() else (at[0], 0)
        reached = np.maximum.accumulate(np.append(latest, at))
        is_late = reached[:-1] - at > self.lag
        count = late + np.cumsum(is_late)
        self.seen.update((int(reached[-1]), int(count[-1])))
        yield new.assign(prior=reached[:-1], late_so_far=count)[is_late]

    def close(self) -> None:
        pass


def late_arrivals(messages: DataFrame, lag_seconds: int = 86400) -> DataFrame:
    """Decoded ``messages`` dated more than ``lag_seconds`` before what their partition has delivered.

    Messages without a ``date`` do not take part. ``late_so_far`` numbers a
    partition's late messages. Offsets must rise from one micro-batch to the next.
    """
    dated = messages.where(F.col("date").isNotNull()).select("partition", "offset", F.col("id").cast("string"), epoch_micros("date").alias("at"))
    late = dated.groupBy("partition").transformWithStateInPandas(
        LateMessages(lag_seconds * 1_000_000), "partition int, offset long, id string, at long, prior long, late_so_far long", "Append", "None"
    )
    # Ids travel as text, as pandas would round large ones beside a NULL.
    return late.select(
        "partition", "offset", F.col("id").cast("long"), from_epoch_micros("at").alias("date"), from_epoch_micros("prior").alias("max_prior_date"),
        F.expr("(prior - at) div 1000000").alias("lag_seconds"), "late_so_far",
    )


def start_alerts(messages: DataFrame, out: str, checkpoint: str, lag_seconds: int = 86400, trigger: dict | None = None) -> StreamingQuery:
    """Write the late ones of decoded streaming ``messages`` to the Parquet folder ``out``, each once.

    The folder keeps a log of finished micro-batches, so a repeated one adds
    nothing; read it with Spark. The query resumes from ``checkpoint``.
    """
    conf, name = messages.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name, None)
    # This kind of state needs a store with column families; a running query keeps the setting it started with.
    conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = late_arrivals(messages, lag_seconds).writeStream.format("parquet").outputMode("append")
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start(out)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)

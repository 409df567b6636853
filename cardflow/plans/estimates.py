"""Approximate reports, sampling and identity grouping over the stored table.

Distinct counts use HyperLogLog sketches at 0.8% relative standard error, so
the 5% bound is six standard errors; quantiles use Spark's Greenwald-Khanna
sketch (``percentile_approx``) at accuracy 10,000 (rank error 0.01%). Both are
mergeable, so they aggregate partially per task and a hot merchant never sits
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.sketches import approx_distinct
from cardflow.functions.timefn import day_of
from cardflow.operators.graph import bipartite_components
from cardflow.schema import TABLE_COLUMNS
from cardflow.sources import tables as S

QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_per_merchant_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cards per (merchant, day)."""
    t = S.stored(spark, folder)
    return t.groupBy("merchant_id", day_of("date").alias("day")).agg(
        approx_distinct("card_id").alias("approx_cards")
    )


def approx_daily_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active clients per day."""
    t = S.stored(spark, folder)
    return t.groupBy(day_of("date").alias("day")).agg(
        approx_distinct("client_id").alias("approx_clients")
    )


def approx_amount_quantiles_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per merchant."""
    t = S.stored(spark, folder).where(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = t.groupBy("merchant_id").agg(F.count("amount").alias("n"), q.alias("_q"))
    return agg.select(
        "merchant_id", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_merchants(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Merchants holding more than ``share`` of all CSV export rows.

    One pass over the rows: per-task partial counts per merchant (a map-side
    combine, so the marketplace merchant costs one row per task) and a
    global row total from the same scan; the final counts are exact, well
    inside the allowed error. The total rides along as a grouping-free
    one-row aggregate broadcast to every task (its size is fixed), so nothing
    is collected to the driver and the partial counts are computed once.
    """
    rows = S.csv_rows(spark, folder).select("merchant_id")
    counts = rows.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_one", F.lit(1))
    heavy = counts.where(F.col("merchant_id").isNotNull()).join(F.broadcast(total), "_one")
    return heavy.where(F.col("_n") > F.lit(share) * F.col("_total")).select(
        "merchant_id", F.col("_n").cast("double").alias("approx_rows")
    )


def sampled_transactions(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample: each row kept independently with probability ``fraction``.

    The draw is a hash of (seed, id), so it does not depend on how the table
    is split into files or tasks.
    """
    t = S.stored(spark, folder)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return t.where(u < F.lit(fraction)).select(*TABLE_COLUMNS)


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clients grouped into identities linked directly or transitively by shared cards."""
    t = S.stored(spark, folder)
    clients = t.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    edges = t.where(F.col("client_id").isNotNull() & F.col("card_id").isNotNull()).select("client_id", "card_id")
    comp = bipartite_components(edges, "client_id", "card_id")
    labelled = clients.join(comp, "client_id", "left").withColumn(
        "component", F.coalesce("component", "client_id")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("client_id", "component", "size")

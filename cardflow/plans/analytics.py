"""Reports over the stored transaction table.

All are declarative aggregations and windows over ``txn_stored``; scans read
only the columns a report uses. Aggregations run partial-then-final, so a
merchant or client holding a large share of rows costs one partial row per
task, not one hot task. Ordered per-key computations use the block
decomposition of ``cardflow.operators.sequences``; top-k per group uses the
salted two-stage plan of ``cardflow.operators.topk``.

Calendar values come from the wall-clock ``date`` with zone-free
expressions, so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.timefn import chunk_start, day_of, epoch_seconds, hour_start, month_start
from cardflow.operators.sequences import previous_row, running_sum
from cardflow.operators.topk import top_k, top_k_per_group
from cardflow.sources import tables as S

SUM_TYPE = "decimal(20,2)"


def _sum_or_null(col) -> F.Column:
    return F.sum(col).cast(SUM_TYPE)


def _sum_or_zero(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_TYPE)


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and refunds per wall-clock hour."""
    t = S.stored(spark, folder)
    return t.groupBy(hour_start("date").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_or_null("amount").alias("amount_sum"),
        F.count(F.when(F.col("amount") < 0, 1)).alias("refund_count"),
    )


def daily_merchant_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant and day: count, total and distinct cards."""
    t = S.stored(spark, folder)
    return t.groupBy("merchant_id", day_of("date").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_or_null("amount").alias("amount_sum"),
        F.countDistinct("card_id").alias("distinct_cards"),
    )


def daily_client_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and day: spending, refunds and net."""
    t = S.stored(spark, folder).where(F.col("client_id").isNotNull())
    agg = t.groupBy("client_id", day_of("date").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_or_zero(F.when(F.col("amount") > 0, F.col("amount"))).alias("spend"),
        _sum_or_zero(F.when(F.col("amount") < 0, F.col("amount"))).alias("refunds"),
    )
    return agg.withColumn("net", (F.col("spend") + F.col("refunds")).cast(SUM_TYPE))


def monthly_chip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: share of transactions with a known entry mode that used the chip."""
    t = S.stored(spark, folder)
    agg = t.groupBy(month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("use_chip"), 1)).alias("chip_count"),
        F.count(F.when(F.col("use_chip").isNull(), 1)).alias("unknown_count"),
    )
    known = F.col("txn_count") - F.col("unknown_count")
    return agg.withColumn("chip_share", F.when(known > 0, F.col("chip_count") / known))


def hour_weekday_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count and total per (weekday, hour) cell of the wall-clock date."""
    t = S.stored(spark, folder)
    return t.groupBy(
        F.dayofweek("date").cast("int").alias("day_of_week"), F.hour("date").cast("int").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("txn_count"), _sum_or_null("amount").alias("amount_sum"))


def state_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant state and year: count, total and distinct merchants."""
    t = S.stored(spark, folder)
    return t.groupBy("merchant_state", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_or_null("amount").alias("amount_sum"),
        F.countDistinct("merchant_id").alias("merchants"),
    )


def top_merchants_by_amount(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k merchants with the largest totals."""
    t = S.stored(spark, folder).where(F.col("merchant_id").isNotNull())
    per = t.groupBy("merchant_id").agg(
        _sum_or_null("amount").alias("amount_sum"), F.count(F.lit(1)).alias("txn_count")
    ).where(F.col("amount_sum").isNotNull())
    ranked = top_k(per, [F.desc("amount_sum"), F.asc("merchant_id")], k)
    return ranked.select("rank", "merchant_id", "amount_sum", "txn_count")


def top_clients_per_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """In each month, the k clients with the largest spending."""
    t = S.stored(spark, folder).where(F.col("client_id").isNotNull())
    per = t.groupBy(month_start("date").alias("month_start"), "client_id").agg(
        _sum_or_null("amount").alias("spend")
    ).where(F.col("spend").isNotNull())
    ranked = top_k_per_group(per, ["month_start"], [F.desc("spend"), F.asc("client_id")], k, salt_on=["client_id"])
    return ranked.select("month_start", "rank", "client_id", "spend")


def refund_summary_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant with refunds: how many, how much, and against what sales."""
    t = S.stored(spark, folder).where(F.col("merchant_id").isNotNull())
    agg = t.groupBy("merchant_id").agg(
        F.count(F.when(F.col("amount") < 0, 1)).alias("refund_count"),
        _sum_or_zero(F.when(F.col("amount") < 0, F.col("amount"))).alias("refund_total"),
        _sum_or_zero(F.when(F.col("amount") > 0, F.col("amount"))).alias("sales_total"),
    ).where(F.col("refund_count") > 0)
    ratio = F.when(F.col("sales_total") != 0, -F.col("refund_total").cast("double") / F.col("sales_total").cast("double"))
    return agg.withColumn("refund_ratio", ratio)


def merchant_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: count, min, max, mean and sample standard deviation of amounts."""
    t = S.stored(spark, folder).where(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    agg = t.groupBy("merchant_id").agg(
        F.count("amount").alias("n"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("amount").alias("_sum"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev_amount"),
    )
    return agg.select(
        "merchant_id", "n", "min_amount", "max_amount",
        (F.col("_sum").cast("double") / F.col("n")).alias("mean_amount"),
        F.when(F.col("n") > 1, F.col("stddev_amount")).alias("stddev_amount"),
    )


def client_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's running total of amounts in (date, id) order."""
    t = S.stored(spark, folder).where(F.col("client_id").isNotNull()).select("id", "client_id", "date", "amount")
    out = running_sum(t, ["client_id"], month_start("date"), ["date", "id"], "amount", "running_total",
                      zero=F.lit(0).cast(SUM_TYPE))
    return out.select("id", "client_id", "date", "amount", F.col("running_total").cast(SUM_TYPE).alias("running_total"))


def card_inter_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Time since the same card's previous transaction."""
    t = S.stored(spark, folder).where(F.col("card_id").isNotNull()).select("id", "card_id", "date")
    out = previous_row(t, ["card_id"], month_start("date"), ["date", "id"], ["id", "date"])
    gap = epoch_seconds("date") - epoch_seconds("prev_date")
    return out.select("id", "card_id", "date", "prev_id", "prev_date", gap.alias("gap_seconds"))


def distinct_cards_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: distinct cards, transactions and first/last date."""
    t = S.stored(spark, folder).where(F.col("client_id").isNotNull())
    return t.groupBy("client_id").agg(
        F.countDistinct("card_id").alias("cards"),
        F.count(F.lit(1)).alias("txn_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def is_online(city) -> F.Column:
    """Merchant city ``ONLINE`` in any case, outer white space ignored."""
    c = F.col(city) if isinstance(city, str) else city
    return F.coalesce(F.upper(F.regexp_replace(c, r"^\s+|\s+$", "")) == "ONLINE", F.lit(False))


def online_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: share of transactions and spending made online."""
    t = S.stored(spark, folder).withColumn("_online", is_online("merchant_city"))
    agg = t.groupBy(month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("_online"), 1)).alias("online_count"),
        _sum_or_null("amount").alias("amount_sum"),
        _sum_or_null(F.when(F.col("_online"), F.col("amount"))).alias("online_amount"),
    )
    return agg.withColumn("online_share", F.col("online_count") / F.col("txn_count"))


def load_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load batch: size, date span and how many days late its oldest row arrived."""
    t = S.stored(spark, folder)
    agg = t.groupBy("processing_timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )
    lag_us = F.unix_micros("processing_timestamp") - epoch_seconds("min_date") * F.lit(1_000_000)
    return agg.withColumn("max_lag_days", F.floor(lag_us / F.lit(86_400_000_000)).cast("long"))


def client_spend_outliers(spark: SparkSession, folder: str, min_amounts: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Transactions far above their client's usual amount.

    Client statistics are one partial aggregation; joining them back lets
    adaptive execution broadcast them when small or split a hot client's
    rows when not.
    """
    t = S.stored(spark, folder).where(F.col("client_id").isNotNull()).select("id", "client_id", "date", "amount")
    stats = t.where(F.col("amount").isNotNull()).groupBy("client_id").agg(
        F.count("amount").alias("_n"),
        F.avg(F.col("amount").cast("double")).alias("client_mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("client_stddev"),
    ).where((F.col("_n") >= min_amounts) & (F.col("client_stddev") > 0)).drop("_n")
    j = t.join(stats, "client_id")
    hit = F.col("amount").cast("double") > F.col("client_mean") + F.lit(sigmas) * F.col("client_stddev")
    return j.where(hit).select("id", "client_id", "date", "amount", "client_mean", "client_stddev")


def card_shared_across_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Cards seen under two or more distinct clients."""
    t = S.stored(spark, folder).where(F.col("card_id").isNotNull())
    agg = t.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.countDistinct("client_id").alias("_clients"),
    ).where(F.col("_clients") >= 2)
    pairs = t.where(F.col("client_id").isNotNull()).select("card_id", "client_id").distinct()
    shared = pairs.join(agg.select("card_id"), "card_id", "left_semi")
    lists = shared.groupBy("card_id").agg(F.array_sort(F.collect_list("client_id")).alias("clients"))
    return lists.join(agg, "card_id").select("card_id", "clients", "txn_count")


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and totals by year, month and day with subtotals and a grand total."""
    t = S.stored(spark, folder).select(
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        "amount",
    )
    agg = t.rollup("year", "month", "day").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_or_null("amount").alias("amount_sum"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "month").when(F.col("_g") == 3, "year").otherwise("all")
    return agg.select(level.alias("level"), "year", "month", "day", "txn_count", "amount_sum")


def merchant_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: first and last seen, active days, clients and transactions."""
    t = S.stored(spark, folder).where(F.col("merchant_id").isNotNull())
    return t.groupBy("merchant_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct(day_of("date")).alias("active_days"),
        F.countDistinct("client_id").alias("clients"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def time_chunk_summary(spark: SparkSession, folder: str, width_days: int = 7) -> DataFrame:
    """Every 7-day chunk holding rows: size, total and date span."""
    t = S.stored(spark, folder)
    return t.groupBy(chunk_start("date", width_days).alias("chunk_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        _sum_or_null("amount").alias("amount_sum"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )

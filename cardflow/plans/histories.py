"""Each stored transaction in the light of earlier ones: risk features, and the purchases behind refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.timefn import epoch_micros
from cardflow.operators.matching import latest_sufficient
from cardflow.operators.sequences import before
from cardflow.sources import tables as S

HOUR = 3600 * 1_000_000
DAY = 24 * HOUR

RISK_FEATURES_SQL = """
SELECT id,
       CASE WHEN card_id IS NOT NULL THEN count(*) OVER card_day END AS card_txn_24h,
       CASE WHEN card_id IS NOT NULL
            THEN CAST(coalesce(sum(amount) FILTER (WHERE amount > 0) OVER card_day, 0) AS DECIMAL(20,2)) END AS card_spend_24h,
       CASE WHEN merchant_id IS NOT NULL THEN count(*) OVER merchant_hour END AS merchant_txn_1h,
       CASE WHEN card_id IS NOT NULL AND merchant_id IS NOT NULL THEN count(*) OVER card_merchant = 0 END AS new_merchant,
       CASE WHEN client_id IS NOT NULL THEN CAST(sum(amount) OVER client AS DOUBLE) / count(amount) OVER client END
            AS client_mean_before,
       CASE WHEN card_id IS NOT NULL THEN (max({'d': date, 'i': id, 's': merchant_state})
            FILTER (WHERE merchant_state IS NOT NULL) OVER card).s END AS last_state,
       CASE WHEN card_id IS NOT NULL THEN (max({'d': date, 'i': id, 's': merchant_state})
            FILTER (WHERE merchant_state IS NOT NULL) OVER card).d END AS last_state_date
FROM txn_stored
WINDOW card_day AS (PARTITION BY card_id ORDER BY date
                    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       merchant_hour AS (PARTITION BY merchant_id ORDER BY date
                         RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       card AS (PARTITION BY card_id ORDER BY date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       client AS (PARTITION BY client_id ORDER BY date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       card_merchant AS (PARTITION BY card_id, merchant_id ORDER BY date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

REFUND_MATCHING_SQL = """
SELECT r.id, r.date, r.card_id, r.merchant_id, CAST(-r.amount AS DECIMAL(10,2)) AS refunded,
       p.id AS purchase_id, p.date AS purchase_date, p.amount AS purchase_amount
FROM txn_stored r
LEFT JOIN txn_stored p
  ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount >= -r.amount AND p.date <= r.date
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.date DESC NULLS LAST, p.id DESC) = 1
"""


def risk_features(rows: DataFrame) -> DataFrame:
    """Per transaction, what its card, client and merchant did before it.

    "Before" is a strictly smaller ``date``, so rows that arrive later with the
    same or a later date never change a feature. ``card_txn_24h``,
    ``card_spend_24h`` and ``merchant_txn_1h`` look back one day or hour,
    boundaries included. A feature is NULL if the id that it goes by is.
    """
    rows = rows.select("id", "date", "card_id", "client_id", "merchant_id", "merchant_state", "amount").withColumn("at", epoch_micros("date"))
    one, state = F.lit(1).cast("long"), F.struct("at", "id", F.col("merchant_state").alias("state"), "date")
    rows = before(
        rows, "card_id", "at", 30 * DAY, DAY,
        recent={"card_txn_24h": one, "card_spend_24h": F.when(F.col("amount") > 0, F.col("amount"))},
        latest={"last": F.when(F.col("merchant_state").isNotNull(), state)},
    )
    rows = before(rows, "merchant_id", "at", DAY, HOUR, recent={"merchant_txn_1h": one})
    rows = before(rows, "client_id", "at", 30 * DAY, totals={"spent": F.col("amount"), "amounts": F.col("amount").isNotNull().cast("long")})
    first = rows.where("card_id IS NOT NULL AND merchant_id IS NOT NULL").groupBy("card_id", "merchant_id").agg(F.min("at").alias("first"))
    # A left join leaves ``first`` NULL where either id is.
    rows = rows.join(first, ["card_id", "merchant_id"], "left")

    def or_zero(name: str, key: str, kind: str) -> F.Column:
        return F.when(F.col(key).isNotNull(), F.coalesce(name, F.lit(0)).cast(kind)).alias(name)

    return rows.select(
        "id", or_zero("card_txn_24h", "card_id", "long"), or_zero("card_spend_24h", "card_id", "decimal(20,2)"),
        or_zero("merchant_txn_1h", "merchant_id", "long"), (F.col("at") == F.col("first")).alias("new_merchant"),
        F.when(F.col("amounts") > 0, F.col("spent").cast("double") / F.col("amounts")).alias("client_mean_before"),
        F.col("last.state").alias("last_state"), F.col("last.date").alias("last_state_date"),
    )


def transaction_risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Risk features of every stored transaction."""
    return risk_features(S.stored(spark, folder))


def match_refunds(rows: DataFrame) -> DataFrame:
    """Per refund, the latest purchase that it can belong to, NULL if there is none.

    That is a row of the same card and merchant, not later than the refund and
    of at least the refunded sum; of several at one time, that of the greatest
    id. Each refund is judged alone.
    """
    rows = rows.select("id", "date", "card_id", "merchant_id", "amount").where("amount IS NOT NULL")
    refunds = rows.where("amount < 0")
    pairs = refunds.select("card_id", "merchant_id").distinct()
    purchases = rows.where("amount > 0").join(pairs, ["card_id", "merchant_id"], "left_semi").select(rows.columns)
    wanted = refunds.select("id", "date", "card_id", "merchant_id", (-F.col("amount")).alias("amount"))
    found = latest_sufficient(wanted, purchases, ["card_id", "merchant_id"], epoch_micros("date"), F.col("id"), (F.col("amount") * 100).cast("long"))
    money = "decimal(10,2)"
    return found.select(
        "id", "date", "card_id", "merchant_id", F.col("amount").cast(money).alias("refunded"),
        F.col("found.id").alias("purchase_id"), F.col("found.date").alias("purchase_date"), F.col("found.amount").cast(money).alias("purchase_amount"),
    )


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase behind every stored refund."""
    return match_refunds(S.stored(spark, folder))

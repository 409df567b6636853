"""For and about clients: monthly statements, and a copy of the table that identifies nobody."""

from __future__ import annotations

import hmac
import os
import secrets
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.timefn import month_start
from cardflow.schema import TABLE_COLUMNS
from cardflow.session import new_run_dir
from cardflow.sinks import layout
from cardflow.sources import tables as S

MONEY = "decimal(20,2)"
LINE = ("id", "date", "card_id", "merchant_id", "merchant_city", "amount")

MONTHLY_STATEMENTS_SQL = """
SELECT client_id, month_start, CAST(closing - charges - refunds AS DECIMAL(20,2)) AS opening, charges, refunds, closing, lines
FROM (SELECT *, CAST(sum(charges + refunds) OVER (PARTITION BY client_id ORDER BY month_start) AS DECIMAL(20,2)) AS closing
      FROM (SELECT client_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
                   CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(20,2)) AS charges,
                   CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(20,2)) AS refunds,
                   list(row(id, date, card_id, merchant_id, merchant_city, amount) ORDER BY date, id) AS lines
            FROM txn_stored WHERE client_id IS NOT NULL GROUP BY 1, 2))
"""


def client_monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and month with transactions: opening balance, all lines in order, closing balance.

    Opening balances are running totals over months, not rows, so a busy
    client costs one row for each month. A statement's lines are one value.
    """
    rows = S.stored(spark, folder).where(F.col("client_id").isNotNull())

    def total(which) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast(MONEY)

    lines = F.array_sort(F.collect_list(F.struct("date", "id", F.struct(*LINE).alias("line"))))
    months = rows.groupBy("client_id", month_start("date").alias("month_start")).agg(
        total(F.col("amount") > 0).alias("charges"), total(F.col("amount") < 0).alias("refunds"), F.transform(lines, lambda x: x["line"]).alias("lines")
    )
    so_far = F.sum(F.col("charges") + F.col("refunds")).over(Window.partitionBy("client_id").orderBy("month_start"))
    return months.withColumn("closing", so_far.cast(MONEY)).select(
        "client_id", "month_start", (F.col("closing") - F.col("charges") - F.col("refunds")).cast(MONEY).alias("opening"), "charges", "refunds", "closing", "lines"
    )


def pseudonymised(rows: DataFrame, secret: str) -> DataFrame:
    """``rows`` with pseudonyms for ``client_id`` and ``card_id``; NULL stays NULL.

    A pseudonym is a keyed digest (HMAC-SHA-256, 128 bits) of the column's name
    and the id, so without ``secret`` trying out ids leads nowhere. A Python
    function computes it because a literal in an expression would show the
    secret in plans and logs.
    """
    key = secret.encode()
    if not key:
        raise ValueError("the secret must not be empty")

    def named(column: str):
        @F.pandas_udf("string")
        def pseudonym(ids: pd.Series) -> pd.Series:
            codes, distinct = pd.factorize(ids)
            names = [hmac.new(key, f"{column}:{x}".encode(), sha256).hexdigest()[:32] for x in distinct]
            return pd.Series([None if c < 0 else names[c] for c in codes], dtype=object)

        return pseudonym(column)

    return rows.withColumns({c: named(c) for c in ("client_id", "card_id")})


def pseudonymised_copy(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write a copy of the stored table in which clients and cards are pseudonyms; the copy read back.

    Without ``secret`` it is taken from the environment variable
    ``PSEUDONYM_SECRET``. If that is not set either, one is made up for this copy
    alone and forgotten.
    """
    secret = secret or os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)
    root = new_run_dir(spark, "pseudonymised_copy")
    layout.write_clustered(pseudonymised(S.stored(spark, folder).select(*TABLE_COLUMNS), secret), root)
    return spark.read.parquet(root).select(*TABLE_COLUMNS)

"""Risk features and refund matching against reference SQL and plain Python."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.functions.timefn import epoch_micros
from cardflow.operators.matching import latest_sufficient
from cardflow.plans import histories
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [("transaction_risk_features", histories.RISK_FEATURES_SQL), ("refund_matching", histories.REFUND_MATCHING_SQL)])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(histories, job)(spark, folder).collect(), duck(folder).execute(sql).fetchall())


SCHEMA = "id long, date timestamp_ntz, card_id string, client_id string, merchant_id string, merchant_state string, amount decimal(10,2)"


def made_up_rows(n):
    """One hot card at one hot merchant, few distinct times, and missing ids."""
    rng = random.Random(n)
    start = dt.datetime(2024, 1, 1)
    return [
        (i, start + dt.timedelta(hours=rng.randrange(200), microseconds=rng.choice([0, 0, 1])), rng.choice(["c", "c", "c", "d", None]), rng.choice(["x", None]),
         rng.choice(["m", "m", "m", "o", None]), rng.choice(["CA", "NY", None]), None if rng.random() < 0.05 else Decimal(rng.randrange(-90, 100)))
        for i in range(n)
    ]


def test_features_look_back_only(spark):
    rows = made_up_rows(400)
    cut = sorted(r[1] for r in rows)[250]
    early = [r for r in rows if r[1] < cut]
    whole = histories.risk_features(spark.createDataFrame(rows, SCHEMA)).join(spark.createDataFrame(early, SCHEMA).select("id"), "id")
    assert_same_rows(whole.collect(), histories.risk_features(spark.createDataFrame(early, SCHEMA)).collect())
    by_id = {r["id"]: r for r in histories.risk_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, date, card, _, merchant, _, _ in rows:
        day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
        assert by_id[i]["card_txn_24h"] == (None if card is None else sum(r[2] == card and date - day <= r[1] < date for r in rows))
        assert by_id[i]["merchant_txn_1h"] == (None if merchant is None else sum(r[4] == merchant and date - hour <= r[1] < date for r in rows))


@pytest.mark.parametrize("tasks", [1, 7, 60])
def test_a_hot_pair_over_many_tasks_finds_the_same_purchases(spark, tasks):
    rows = made_up_rows(900)
    want = []
    for i, date, card, _, merchant, _, amount in rows:
        if amount is not None and amount < 0:
            fit = [(r[1], r[0]) for r in rows if card and merchant and (r[2], r[4]) == (card, merchant) and r[1] <= date and r[6] is not None and r[6] >= -amount]
            want.append((i, max(fit)[1] if fit else None))
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = histories.match_refunds(spark.createDataFrame(rows, SCHEMA)).select("id", "purchase_id").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_offers_and_no_requests(spark):
    rows = spark.createDataFrame(made_up_rows(50), SCHEMA).where("amount IS NOT NULL")
    args = (["card_id"], epoch_micros("date"), F.col("id"), F.abs("amount"))
    assert latest_sufficient(rows, rows.limit(0), *args).where("found IS NULL").count() == rows.count()
    assert latest_sufficient(rows.limit(0), rows, *args).count() == 0

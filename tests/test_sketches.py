from pyspark.sql import functions as F

from cardflow.functions.sketches import approx_distinct, distinct_sketch


def test_small_groups_take_little_room_and_are_counted_right(spark):
    # Made-up cards: group 0 has none, group 1 an empty text, group n the cards 1 to n.
    rows = spark.createDataFrame(
        [(0, None), (1, ""), (1, None)] + [(n, str(card)) for n in (2, 19) for card in range(n) for _ in range(3)], "n int, card string"
    )
    got = rows.groupBy("n").agg(approx_distinct("card").alias("cards"), F.length(distinct_sketch("card")).alias("size")).collect()
    assert {r["n"]: r["cards"] for r in got} == {0: 0.0, 1: 1.0, 2: 2.0, 19: 19.0}
    assert all(r["size"] < 500 for r in got)


def test_large_groups_are_within_bounds(spark):
    cards = spark.range(40_000).select((F.col("id") % 4).alias("n"), (F.col("id") % 30_000).cast("string").alias("card"))
    exact = {r["n"]: r["c"] for r in cards.groupBy("n").agg(F.countDistinct("card").alias("c")).collect()}
    for r in cards.groupBy("n").agg(approx_distinct("card").alias("c")).collect():
        assert abs(r["c"] - exact[r["n"]]) <= 0.05 * exact[r["n"]]

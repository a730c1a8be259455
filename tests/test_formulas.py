"""Rate, ratio and ranking formulas on small made-up counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopstream.functions.money import fraction, per_unit, percent, ratio2
from shopstream.operators import reports


def test_percentages(spark):
    df = spark.createDataFrame([(1250, 350, 45), (890, 125, 18)], "v long, c long, p long")
    got = df.select(percent(F.col("c"), F.col("v")), percent(F.col("p"), F.col("v")), percent(F.col("p"), F.col("c"))).collect()
    assert [tuple(r) for r in got] == [(28.0, 3.6, 12.86), (14.04, 2.02, 14.4)]


def test_fractions_round_half_up_and_null_on_zero(spark):
    df = spark.createDataFrame([(3, 2), (1, 8), (0, 0), (5, 3)], "a long, b long")
    got = [r[0] for r in df.select(fraction(F.col("a"), F.col("b"))).collect()]
    assert got == [D("1.5000"), D("0.1250"), None, D("1.6667")]


def test_order_value(spark):
    df = spark.createDataFrame([(D("1523.47"), 42), (D("1876.92"), 51), (D("1.00"), 0)], "m decimal(18,2), n long")
    assert [r[0] for r in df.select(per_unit(F.col("m"), F.col("n"))).collect()] == [D("36.27"), D("36.80"), None]


def test_sessions_per_user(spark):
    df = spark.createDataFrame([(2147, 1523), (2031, 1456)], "s long, u long")
    assert [r[0] for r in df.select(ratio2(F.col("s"), F.col("u"))).collect()] == [1.41, 1.39]


def test_product_status_rules_in_order(spark):
    counts = [(101, 5, 4), (100, 9, 4), (50, 21, 2), (50, 20, 2)]
    rows = []
    for i, (v, c, p) in enumerate(counts):
        rows += [("page_view", f"p_{i}")] * v + [("add_to_cart", f"p_{i}")] * c + [("purchase", f"p_{i}")] * p
    silver = spark.createDataFrame(rows, "event_type string, product_id string").withColumn("category", F.lit("c"))
    got = {r.product_id: r.product_status for r in reports.product_status(silver).collect()}
    assert got == {"p_0": "High View, Low Sales", "p_1": "Low Cart Addition", "p_2": "Cart Abandonment",
                   "p_3": "Good Performer"}


def test_ranked_products_and_daily_rank(spark):
    rows = [("page_view", "a")] * 1250 + [("page_view", "b")] * 890 + [("page_view", "c")] * 762
    silver = spark.createDataFrame(rows, "event_type string, product_id string").withColumn("category", F.lit("x"))
    assert [(r.rank, r.product_id) for r in reports.ranked_products(silver).collect()] == [(1, "a"), (2, "b"), (3, "c")]
    day = dt.date(2025, 3, 1)
    daily = spark.createDataFrame([(day, "x", 4521), (day, "y", 3892), (day, "z", 3892), (day, "w", 3124)],
                                  "event_date date, category string, event_count long")
    got = {r.category: r.daily_rank for r in reports.category_daily_rank(daily).collect()}
    assert got == {"x": 1, "y": 2, "z": 2, "w": 4}

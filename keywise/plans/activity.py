"""What customers and users do over time: visits and overlapping orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keywise.operators.skew import salted_join
from keywise.sources.tables import read_table
from keywise.workspace import stored


def visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id``, ``started_at``, ``ended_at``, ``events``: distinct events with
    no more than ``gap_minutes`` between neighbours.

    Events in one time window of that length always belong together, so they
    are reduced to one row before a user's windows are put in order.  A user
    has few windows, however many events.
    """
    gap = F.expr(f"interval {gap_minutes} minutes")
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    windows = known.groupBy("user_id", F.window("ts", f"{gap_minutes} minutes")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n")
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True)).cast("int")
    numbered = windows.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("events")
    ).drop("visit")


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events grouped into visits with pauses of at most 30 minutes."""
    return visits(read_table(spark, tables_dir, "events"))


def open_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of one customer's orders that are open at the same time, from
    their order date to their last shipment.

    The earlier order of a pair is looked for in every time bin that it covers,
    the later one only in the bin where it begins, so they meet once.  A bin is
    as long as orders are open on average: an order covers about two.
    Customers with very many orders are split.
    """
    shipped = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.max("l_shipdate").alias("until"))
    spans = orders.join(shipped, "o_orderkey").where("o_custkey is not null and until >= o_orderdate")
    spans = stored(spans.select("o_custkey", "o_orderkey", F.col("o_orderdate").alias("since"), "until"), "open-orders")
    bin_days = max(1, round(spans.agg(F.avg(F.datediff("until", "since"))).first()[0] or 1))

    def bin_of(moment: str) -> Column:
        return F.floor(F.datediff(moment, F.lit("1970-01-01").cast("date")) / bin_days)

    earlier, later = (spans.select("o_custkey", *[F.col(c).alias(f"{c}_{side}") for c in ("o_orderkey", "since", "until")]) for side in "ab")
    earlier = earlier.withColumn("bin", F.explode(F.sequence(bin_of("since_a"), bin_of("until_a"))))
    later = later.withColumn("bin", bin_of("since_b"))
    pairs = salted_join(earlier, later, ["o_custkey", "bin"]).where(
        "o_orderkey_a != o_orderkey_b and since_b <= until_a and (since_a < since_b or since_a = since_b and o_orderkey_a < o_orderkey_b)"
    )
    return pairs.select(
        "o_custkey", F.least("o_orderkey_a", "o_orderkey_b").alias("order_a"), F.greatest("o_orderkey_a", "o_orderkey_b").alias("order_b"),
        F.col("since_b").alias("both_from"), F.least("until_a", "until_b").alias("both_until"),
    )


def orders_open_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of one customer that could be shipped together, as both are open at the same time."""
    return open_together(read_table(spark, tables_dir, "orders"), read_table(spark, tables_dir, "lineitem"))


# The same results stated as SQL over the tables (DuckDB dialect).

VISITS_SQL = """
WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS begins FROM known WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events FROM numbered GROUP BY user_id, visit
"""

OPEN_TOGETHER_SQL = """
WITH spans AS (
  SELECT o_custkey, o_orderkey, o_orderdate, max(l_shipdate) AS until FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL GROUP BY ALL HAVING until >= o_orderdate)
SELECT a.o_custkey, a.o_orderkey AS order_a, b.o_orderkey AS order_b, greatest(a.o_orderdate, b.o_orderdate) AS both_from,
       least(a.until, b.until) AS both_until
FROM spans a JOIN spans b ON a.o_custkey = b.o_custkey AND a.o_orderkey < b.o_orderkey AND a.o_orderdate <= b.until AND b.o_orderdate <= a.until
"""

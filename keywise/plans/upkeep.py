"""Looking after stored tables: comparing copies and profiling columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keywise.sources.tables import read_table

_BRANCHES = 16


def store_copy(df: DataFrame, path: str, leaves: int = 64) -> None:
    """Store ``df`` below ``path`` in parts by row hash, with a digest of each
    part that doesn't depend on the order of its rows."""
    columns = df.columns
    leaf = F.pmod(F.xxhash64(*columns), F.lit(leaves)).cast("int")
    df.withColumn("_leaf", leaf).repartition("_leaf").write.partitionBy("_leaf").parquet(f"{path}/rows")
    row = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in columns])
    stored = df.sparkSession.read.parquet(f"{path}/rows")
    digests = stored.groupBy("_leaf").agg(F.count("*").alias("n"), F.bit_xor(row).alias("odd"), F.sum(row % (1 << 32)).alias("sum"))
    digests.coalesce(1).write.parquet(f"{path}/digests")


def compare_copies(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Rows that two copies stored with the same number of parts don't hold
    equally often, with ``first_count`` and ``second_count``.

    The digests form a tree: only branches that differ are followed to their
    parts, and only parts that differ are read.
    """
    tree = [spark.read.parquet(f"{path}/digests").select("_leaf", F.struct("n", "odd", "sum").alias(f"d{i}")) for i, path in enumerate((first, second))]
    both = tree[0].join(tree[1], "_leaf", "full").withColumn("branch", F.pmod("_leaf", F.lit(_BRANCHES)))
    digest = [F.xxhash64(F.array_sort(F.collect_list(F.struct("_leaf", f"d{i}")))).alias(f"d{i}") for i in (0, 1)]
    branches = both.groupBy("branch").agg(*digest).where("d0 != d1").select("branch")
    differing = both.join(branches, "branch").where(~F.col("d0").eqNullSafe(F.col("d1"))).select("_leaf").collect()  # one number per part
    leaves = [row[0] for row in differing]
    counted = []
    for path, ones in ((first, (1, 0)), (second, (0, 1))):
        rows = spark.read.parquet(f"{path}/rows").where(F.col("_leaf").isin(leaves)).drop("_leaf")
        counted.append(rows.select("*", F.lit(ones[0]).alias("first_count"), F.lit(ones[1]).alias("second_count")))
    rows = counted[0].unionByName(counted[1])
    columns = rows.columns[:-2]
    sums = rows.groupBy(*columns).agg(*[F.sum(c).alias(c) for c in ("first_count", "second_count")])
    return sums.where("first_count != second_count")


TABLES = (
    "vocabulary", "students", "student_emails", "exam_scores", "laptops", "laptop_offers", "metric_lines", "message_lines",
    "movie_records", "encounters",
)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``rows``, ``nulls``, ``distinct_values``
    and ``commonest_count``, all exact, from one scan.  Equal values are
    counted in each task before they are brought together."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
    counts = df.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    profile = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.coalesce(F.sum(known), F.lit(0))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.coalesce(F.max(known), F.lit(0)).alias("commonest_count"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(profile, "column_name", "left").na.fill(0)


def input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, distinct values and the commonest value's count for every column of the input tables."""
    profiles = [column_profile(read_table(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in TABLES]
    return reduce(DataFrame.unionByName, profiles)

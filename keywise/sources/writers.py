"""Writers and readers for text, delimited, CSV and JSON folders, and the
one-pass writer that splits parsed rows into a typed table and a quarantine.

All writes are parallel: every task writes its own file, so nothing passes
through the Spark driver.  A writer fails if its target exists, unless the
caller asks for ``replace=True``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keywise.functions.text import field, split_fields, tagged_parts


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_delimited(df: DataFrame, path: str, columns: list[str], sep: str = " ", replace: bool = False) -> None:
    """Write one text line per row, the columns joined by ``sep``.

    Doubles are printed in a form that parses back to the same double.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])
    df.select(line.alias("value")).write.mode(_mode(replace)).text(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = " ",
    on_error: str = "fail",
) -> DataFrame:
    """Read text lines split at ``sep`` and cast field by field to ``schema``.

    Extra fields are ignored.  A short line or a field that does not cast is
    an error: ``on_error="fail"`` stops the job, ``"drop"`` leaves the line
    out and ``"null"`` keeps it with null in the bad fields.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if on_error not in ("fail", "drop", "null"):
        raise ValueError("on_error must be 'fail', 'drop' or 'null'")
    fields = split_fields(F.col("_line"), sep)
    raw = [field(fields, i) for i in range(len(schema.fields))]
    typed = [r.try_cast(f.dataType) for r, f in zip(raw, schema.fields)]
    ok = F.lit(True)
    for r, t in zip(raw, typed):
        ok = ok & r.isNotNull() & t.isNotNull()
    lines = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "_line")
    out = lines.select(*[t.alias(f.name) for t, f in zip(typed, schema.fields)], ok.alias("_ok"), "_line")
    if on_error == "fail":
        out = out.withColumn(
            "_ok", F.when(F.col("_ok"), True).otherwise(F.raise_error(F.concat(F.lit("malformed line: "), "_line")))
        )
        out = out.where("_ok")
    elif on_error == "drop":
        out = out.where("_ok")
    return out.drop("_ok", "_line")


_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write CSV files with a header line.  Null becomes an empty field, empty
    text a quoted one; text keeps its spaces, quotes and line breaks."""
    df.write.mode(_mode(replace)).options(**_CSV, emptyValue='""', quoteAll=False).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header line using a fixed schema; an empty
    field reads as null, a quoted empty one as empty text."""
    return spark.read.options(**_CSV, nullValue="\u0000", emptyValue="", multiLine=True).schema(schema).csv(path)


def write_json(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write JSON lines; with ``replace`` whatever the target folder held is
    replaced."""
    df.write.mode(_mode(replace)).format("json").save(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines.  Without a schema, Spark infers one from the data.
    Pass the schema when reading back written JSON: null fields are omitted
    on write and would otherwise vanish from an inferred schema."""
    reader = spark.read.option("allowSingleQuotes", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_tagged(
    df: DataFrame, path: str, sender: str = "sender", body: str = "body", replace: bool = False
) -> None:
    """Write ``sender // body`` text lines."""
    line = F.concat(F.col(sender), F.lit(" // "), F.col(body))
    df.select(line.alias("value")).write.mode(_mode(replace)).text(path)


def read_tagged(spark: SparkSession, path: str) -> DataFrame:
    """Read ``sender // body`` lines and split them at the first ``//``,
    both parts trimmed; lines without a tag or sender are left out."""
    parts = tagged_parts(F.col("value"))
    lines = spark.read.text(path, lineSep="\n")
    return lines.where(parts.valid).select(parts.sender.alias("sender"), parts.body.alias("body"))


class SplitTables(NamedTuple):
    """Where accepted and rejected rows were written, and how to read them."""

    path: str
    schema: StructType

    def read(self, spark: SparkSession, outcome: str) -> DataFrame:
        """Rows of one outcome ('valid' or 'quarantine'); the filter on the
        partition column prunes the other outcome's files from the scan."""
        return spark.read.schema(self.schema).parquet(self.path).where(F.col("outcome") == outcome).drop("outcome")

    def valid(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "valid")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "quarantine")


def write_split(df: DataFrame, valid: Column, path: str) -> SplitTables:
    """Write accepted and rejected rows in one pass over the input.

    The rows go to one Parquet dataset partitioned by outcome, so the input is
    scanned once and each outcome is a separately readable table
    (``<path>/outcome=valid`` and ``<path>/outcome=quarantine``).
    """
    outcome = F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine"))
    tagged = df.withColumn("outcome", outcome)
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return SplitTables(path, tagged.schema)

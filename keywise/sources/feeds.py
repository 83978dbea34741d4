"""Parsers for the raw feeds: metric lines, tagged messages and movie records.

Each parser returns the input rows with typed columns added and a boolean
``valid`` column, so one scan can feed both the typed table and the
quarantine of rejected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keywise.functions.numbers import parse_decimal
from keywise.functions.text import field, raw_tagged_parts, split_fields, tagged_parts


# A valid metric line: a non-empty first field, one space, a decimal number
# (sign and exponent allowed), then the end of the line or a space and
# anything.  The same lines pass as when the line is split at each single
# space and the first two fields are checked; one regular expression per
# line is cheaper than a split plus a second pattern.
METRIC_LINE = r"(?s)^([^ ]+) ([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?: .*)?\z"


def _metric_name(line: Column) -> Column:
    return F.regexp_extract(line, METRIC_LINE, 1)


def _metric_value(line: Column) -> Column:
    """The parsed value, null on an invalid line; a number too large for a
    double (which would read as Infinity) is invalid too."""
    v = F.regexp_extract(line, METRIC_LINE, 2).try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def metric_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``name value`` lines split at each single space.

    Valid when the first field is non-empty and the second is a decimal
    number (sign and exponent allowed; NaN, Infinity and empty fields are
    not).  Further fields are ignored.  Adds ``name``, ``value`` (null on
    invalid lines) and ``valid``.
    """
    value = _metric_value(F.col(line))
    parsed = lines.withColumn("value", value).withColumn("valid", F.col("value").isNotNull())
    return parsed.withColumn("name", F.when(F.col("valid"), _metric_name(F.col(line))))


def valid_metric_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """Only the valid readings, as ``(name, value)``."""
    parsed = lines.select(_metric_name(F.col(line)).alias("name"), _metric_value(F.col(line)).alias("value"))
    return parsed.where(F.col("value").isNotNull())


def lenient_metric_readings(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per line: the name (null when empty) and the value (null when
    missing or not a number), each judged on its own."""
    fields = split_fields(F.col(line), " ")
    name = field(fields, 0)
    return lines.select(
        F.when(F.length(name) > 0, name).alias("name"),
        parse_decimal(field(fields, 1)).alias("value"),
    )


def message_parts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split ``sender // body`` lines at the first ``//``, both parts trimmed.
    Adds ``sender``, ``body`` and ``valid`` (a ``//`` and a non-empty sender)."""
    parts = tagged_parts(F.col(line))
    return lines.withColumns({"sender": parts.sender, "body": parts.body, "valid": parts.valid})


def raw_message_parts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split as a plain ``split("//")`` reader does (untrimmed sender, body up
    to a second ``//``); valid whenever the line has a ``//``."""
    parts = raw_tagged_parts(F.col(line))
    return lines.withColumns({"sender": parts.sender, "body": parts.body, "valid": parts.valid})


# Source field name and Spark type of each catalogue column, in output order.
MOVIE_FIELDS = [
    ("title", "Title", "string"),
    ("major_genre", "Major_Genre", "string"),
    ("imdb_rating", "IMDB_Rating", "double"),
    ("release_date", "Release_Date", "string"),
    ("director", "Director", "string"),
    ("us_gross", "US_Gross", "bigint"),
    ("running_time_min", "Running_Time_min", "int"),
]


def movie_catalogue(
    records: DataFrame, record: str = "record", fields: Sequence[tuple[str, str, str]] = MOVIE_FIELDS
) -> DataFrame:
    """Parse one JSON object per row into the columns ``fields`` (name, JSON
    field, type) and ``valid``.

    A record is valid when it is exactly one JSON object, whatever its fields
    hold.  ``string`` columns keep the text of a JSON number (``1941`` gives
    ``'1941'``), ``text`` columns do not; number columns are null where the
    field is not a number.
    """
    # In an array with a closing 0, text after the object cannot go unseen.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(record), F.lit(",0]")))
    with_parsed = records.withColumn("_parsed", parsed)

    def at(path: str, kind: str) -> Column:
        return F.try_variant_get("_parsed", path, kind)

    valid = F.schema_of_variant(at("$[0]", "variant")).startswith("OBJECT") & (at("$[1]", "int") == 0) & at("$[2]", "variant").isNull()
    columns = {"valid": F.coalesce(valid, F.lit(False))}
    for out, source, kind in fields:
        value = at(f"$[0].{source}", "string" if kind == "text" else kind)
        if kind != "string":
            types = "^STRING" if kind == "text" else "^(BIGINT|DECIMAL|DOUBLE)"
            value = F.when(F.schema_of_variant(at(f"$[0].{source}", "variant")).rlike(types), value)
        columns[out] = F.when(valid, value)
    return with_parsed.withColumns(columns).drop("_parsed")

"""Reading tables and raw feeds, and writing results back out."""

from keywise.sources.feeds import (
    MOVIE_FIELDS,
    lenient_metric_readings,
    message_parts,
    metric_readings,
    movie_catalogue,
    raw_message_parts,
)
from keywise.sources.tables import read_table
from keywise.sources.writers import (
    read_csv,
    read_delimited,
    read_json,
    read_tagged,
    write_csv,
    write_delimited,
    write_json,
    write_split,
    write_tagged,
)

__all__ = [
    "MOVIE_FIELDS",
    "lenient_metric_readings",
    "message_parts",
    "metric_readings",
    "movie_catalogue",
    "raw_message_parts",
    "read_table",
    "read_csv",
    "read_delimited",
    "read_json",
    "read_tagged",
    "write_csv",
    "write_delimited",
    "write_json",
    "write_split",
    "write_tagged",
]

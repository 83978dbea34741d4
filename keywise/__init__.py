"""keywise: batch and streaming analytics on keyed data, built on Spark DataFrames.

The package answers questions about exam results, laptop offers, metric feeds,
tagged message feeds, movie catalogues and proximity readings.  Every job is a
declarative Spark plan: scans and filters reach the Parquet reader, keyed work
is aggregated map-side before it shuffles, and hot keys are split instead of
being funnelled into one task.

Layout
------
``functions``  column expressions (parsing, tokenising, speed ticks, calendar)
``sources``    table reads, feed parsers, text/CSV/JSON writers, generators
``operators``  reusable DataFrame-in, DataFrame-out building blocks
``plans``      the end-to-end jobs, one function per question
``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

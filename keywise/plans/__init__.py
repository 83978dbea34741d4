"""End-to-end jobs, one function per question.

Each job taking ``(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (``<tables_dir>/<table>.parquet``) and returns a lazy
DataFrame; jobs that write results put them below the session's
``spark.checkpoint.dir``.  The functions taking DataFrames hold the logic and
can be reused on any source.
"""

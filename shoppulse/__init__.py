"""shoppulse: real-time shop analytics as Spark DataFrame jobs.

The library turns app start logs, user action logs, raw collector lines and
database change feeds into the tables behind a live shop dashboard: daily
active devices, order revenue with masked phones, hour-by-hour comparisons,
coupon-abuse alerts and a searchable sale-detail view.

Layout
------
functions/  Column -> Column helpers (time, text, JSON)
sources/    table readers, stream sources and the keyed-merge sinks
operators/  DataFrame -> DataFrame building blocks, shared by batch and streaming
plans/      one function per named query: (spark, tables_dir) -> DataFrame
streaming/  Structured Streaming jobs (foreachBatch merges, checkpoints)
"""

__version__ = "0.1.0"

"""crashlens: road-crash extract analytics on Apache Spark.

``crashlens.jobs`` has one ``(spark, root)`` entry point per query; ``crashlens.plans`` holds the
analyses as functions of DataFrames; ``crashlens.operators`` the reusable ranking, pair-counting
and graph operators; ``crashlens.sources`` reading and writing; ``crashlens.streaming`` the
Structured Streaming jobs.
"""

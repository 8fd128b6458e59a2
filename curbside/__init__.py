"""curbside: DataFrame operators for kerbside parking-sensor analytics on Spark.

The package turns raw sensor stays, bay outlines, weekly restriction records,
public holidays and stored bay vectors into dashboards, rule-resolved feature
tables, a bay similarity graph and a cost-sensitive violation model. Every
operator is a function from DataFrames to a lazy DataFrame; only writers,
model fits and checkpoints start Spark jobs.

Layout:
    sources    table readers and writers (Parquet, CSV)
    functions  column expressions (geometry, time of day, keyed randomness, text flags)
    operators  the relational building blocks
    plans      complete jobs over a folder of tables, one per published query
    streaming  Structured Streaming versions of the ingest and usage jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""Ready-made jobs, each a function ``job(spark, folder) -> DataFrame`` over a folder of Parquet tables."""

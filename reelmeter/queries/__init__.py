"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains one `<name>.parquet` per table in `reelmeter.schemas.TABLES` and is
read-only. Jobs write under `output`, which defaults to a new path in `spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with equivalent DuckDB queries, where expressible in SQL.
"""

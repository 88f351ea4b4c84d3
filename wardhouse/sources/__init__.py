"""Data sources and sinks: input Parquet files, the table store and relational databases."""

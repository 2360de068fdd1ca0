"""Sources and sinks: Parquet tables, CSV directories, SQL dumps and relational databases."""

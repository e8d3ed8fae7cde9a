"""Sources and sinks: Parquet tables, catalog files, CSV exports and relational databases."""

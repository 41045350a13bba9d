"""Sources and sinks: raw tables, CSV and Parquet files, the lake and catalog tables."""

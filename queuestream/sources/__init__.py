"""Sources and sinks: the queue log, table folders, CSV and Parquet landing."""

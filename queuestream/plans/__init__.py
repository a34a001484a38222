"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``queue_log.parquet``, ``outbox.parquet``,
``customer_accounts.parquet``, ``event_types.parquet``,
``queue_bindings.parquet``, ``consumer_offsets.parquet`` and ``events.parquet``.
"""

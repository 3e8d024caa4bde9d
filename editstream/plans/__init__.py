"""Named jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one parquet folder or file per table, named
``feed_messages.parquet``, ``edit_archive.parquet``, ``line_messages.parquet``
and ``counter_output.parquet``.
"""

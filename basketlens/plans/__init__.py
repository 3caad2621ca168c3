"""Jobs: each reads the project's tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir, **parameters)`` where ``tables_dir``
holds ``invoice_lines.parquet`` and the other tables.
"""

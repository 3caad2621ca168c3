"""Readers and writers: Parquet folders, JDBC tables, workbooks and exports."""

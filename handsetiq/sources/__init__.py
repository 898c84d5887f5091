"""Readers and writers: Parquet tables, CSV files, text logs, LIBSVM and JDBC."""

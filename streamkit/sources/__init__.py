"""Readers and writers: parquet tables and file streams, Kafka, sockets, console, JDBC."""

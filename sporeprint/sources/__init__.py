"""Readers and writers for Parquet tables, TSV exports, JSON documents and image folders."""

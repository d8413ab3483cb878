"""Readers for CSV, text and Parquet input, and the stored tables that jobs write to.

A path is anything that Spark accepts: a file, a directory or a glob, on any Hadoop file system.
"""

"""Batch jobs that take DataFrames and write to tables, directories or topics."""

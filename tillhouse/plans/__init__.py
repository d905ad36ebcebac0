"""Batch jobs that backfill, merge and repair stored tables.

Each job takes ``source``, the directory of input tables, and ``output``, the directory of the tables it
maintains. All jobs are idempotent.
"""

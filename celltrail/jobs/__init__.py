"""Batch jobs that read from input paths and write to output paths.

Existing output is never overwritten: a job either fails or appends to a table that supports restarts.
"""

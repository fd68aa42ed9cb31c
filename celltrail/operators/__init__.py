"""Generic distributed operators that are independent of the call record schema.

Each operator returns exact results and keeps its tasks small under data skew, when one key has a large share of rows.
"""

"""Structured Streaming jobs that compute the batch metrics incrementally from live feeds.

Every job takes streaming DataFrames and a dedicated directory for its checkpoint and tables, and
returns a `StreamJob`. No job uses a watermark, because rows may arrive any number of days late
and must still be counted.
"""

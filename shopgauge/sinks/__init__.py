"""Rerun-safe writers for report tables, logs, a database and the warehouse."""

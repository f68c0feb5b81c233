"""End-to-end jobs that read source tables, compute metrics, and build and publish reports."""

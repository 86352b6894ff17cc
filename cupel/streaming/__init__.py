"""Structured Streaming jobs that ingest files from the landing zone.

Each function starts a query and returns it. By default the query processes all available files
and stops; pass ``every="1 minute"`` to keep it running. On restart, it resumes from its
checkpoint in the warehouse without losing or duplicating rows.
"""

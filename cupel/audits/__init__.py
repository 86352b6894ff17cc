"""Audit reports on the data and on what the quality checks reject, mask or fail to detect."""

"""Incremental jobs that update tables batch by batch instead of rebuilding them.

Each job takes a batch name and writes each of its tables once under that name, based on the
state before that batch. This makes the jobs idempotent: a batch that is retried after an
interruption at any point is applied exactly once.
"""

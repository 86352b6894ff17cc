"""Batch jobs: source to landing, landing to bronze, bronze to silver, silver to gold."""

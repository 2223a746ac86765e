"""Operators: idempotent landing of both feeds and the data-quality checks."""

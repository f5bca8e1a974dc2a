"""Reusable DataFrame operators: latest row per key, stable ids, keyed
merges, schema conformance, cursors and data-quality checks."""

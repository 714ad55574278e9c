"""Reusable DataFrame-to-DataFrame operators: rows, keys, rules, scoring, quality, metrics."""

"""Declared table schemas, typed scans and atomic run storage."""

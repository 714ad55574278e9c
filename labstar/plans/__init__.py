"""Multi-step plans: warehouse load, ingest, catalogue merges, lifecycle and reports."""

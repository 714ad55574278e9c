"""Column expressions: classification, exact rounding, calendar and privacy helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

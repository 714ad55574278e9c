"""labstar: a Spark-native analytics engine for laboratory test results.

Submissions of biomarker measurements are validated, classified against optimal
bands and safety bounds, scored per report and stored; a pseudonymised star
schema supports deficiency and cohort analysis; request logs and scraped metric
samples feed counters, rates and latency quantiles. Everything is expressed
with DataFrame, Spark SQL and Structured Streaming operations.
"""

__version__ = "0.1.0"

"""Declared schemas of the operational, rule and telemetry tables.

Tables are always read with these schemas rather than inferred ones, so a file
with a drifted type fails loudly instead of silently changing query semantics.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURE = DecimalType(12, 4)
SCORE = DecimalType(5, 2)
CONFIDENCE = DecimalType(4, 3)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BIOMARKER_THRESHOLDS = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("unit", StringType()),
    ("category", StringType()),
    ("optimal_min", MEASURE),
    ("optimal_max", MEASURE),
    ("lab_ref_min", MEASURE),
    ("lab_ref_max", MEASURE),
    ("priority", ShortType()),
    ("evidence", StringType()),
    ("version", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

RED_FLAG_THRESHOLDS = _struct(
    ("id", StringType()),
    ("biomarker_name", StringType()),
    ("unit", StringType()),
    ("red_flag_low", MEASURE),
    ("red_flag_high", MEASURE),
    ("urgency", StringType()),
    ("message", StringType()),
    ("validated_by", StringType()),
    ("validated_at", DateType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
)

RECOMMENDATIONS = _struct(
    ("id", StringType()),
    ("biomarker_id", StringType()),
    ("type", StringType()),
    ("description", StringType()),
    ("condition", StringType()),
    ("product_name", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
)

RULE_SHEET = _struct(
    ("line_no", IntegerType()),
    ("name", StringType()),
    ("unit", StringType()),
    ("category", StringType()),
    ("optimal_min", DoubleType()),
    ("optimal_max", DoubleType()),
    ("lab_min", DoubleType()),
    ("lab_max", DoubleType()),
    ("priority", ShortType()),
    ("red_low", DoubleType()),
    ("red_high", DoubleType()),
)

PATIENTS = _struct(
    ("id", StringType()),
    ("pseudonym", StringType()),
    ("age", ShortType()),
    ("sex", StringType()),
    ("segment", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

ANALYSIS_REPORTS = _struct(
    ("id", StringType()),
    ("patient_id", StringType()),
    ("lab_name", StringType()),
    ("report_date", DateType()),
    ("total_biomarkers", ShortType()),
    ("optimality_score", SCORE),
    ("biological_age", SCORE),
    ("has_red_flags", BooleanType()),
    ("red_flag_count", ShortType()),
    ("extraction_confidence", CONFIDENCE),
    ("created_at", TimestampType()),
)

BIOMARKER_RESULTS = _struct(
    ("id", StringType()),
    ("report_id", StringType()),
    ("biomarker_name", StringType()),
    ("value", MEASURE),
    ("unit", StringType()),
    ("lab_status", StringType()),
    ("optimality_status", StringType()),
    ("is_red_flag", BooleanType()),
    ("created_at", TimestampType()),
)

SUBJECT = _struct(
    ("pseudonym", StringType()),
    ("age", ShortType()),
    ("sex", StringType()),
    ("segment", StringType()),
)

MEASUREMENT = _struct(
    ("id", StringType()),
    ("biomarker_name", StringType()),
    ("value", DoubleType()),
)

SUBMISSIONS = _struct(
    ("report_id", StringType()),
    ("patient_id", StringType()),
    ("patient", SUBJECT),
    ("lab_name", StringType()),
    ("report_date", DateType()),
    ("received_at", TimestampType()),
    ("biological_age", SCORE),
    ("extraction_confidence", CONFIDENCE),
    ("measurements", ArrayType(MEASUREMENT, True)),
)

REQUEST_LOG = _struct(
    ("ts", TimestampType()),
    ("logged_at", TimestampType()),
    ("instance", StringType()),
    ("method", StringType()),
    ("path", StringType()),
    ("status", IntegerType()),
    ("duration_s", DoubleType()),
)

METRIC_SAMPLES = _struct(
    ("metric", StringType()),
    ("labels", MapType(StringType(), StringType(), True)),
    ("ts", TimestampType()),
    ("value", DoubleType()),
)

OBJECT_MANIFEST = _struct(
    ("object_id", StringType()),
    ("bucket", StringType()),
    ("created_at", TimestampType()),
    ("size_bytes", LongType()),
    ("content_type", StringType()),
)

PATIENT_UPDATES = _struct(
    ("patient_id", StringType()),
    ("op", StringType()),
    ("age", ShortType()),
    ("sex", StringType()),
    ("segment", StringType()),
    ("changed_at", TimestampType()),
)

EXTENDED_RESULTS = _struct(
    ("id", StringType()),
    ("report_id", StringType()),
    ("biomarker_name", StringType()),
    ("value", MEASURE),
    ("unit", StringType()),
    ("created_at", TimestampType()),
)

REPORT_FILES = _struct(
    ("object_id", StringType()),
    ("uploaded_at", TimestampType()),
    ("content", StringType()),
)

TABLES: dict[str, StructType] = {
    "biomarker_thresholds": BIOMARKER_THRESHOLDS,
    "red_flag_thresholds": RED_FLAG_THRESHOLDS,
    "recommendations": RECOMMENDATIONS,
    "rule_sheet": RULE_SHEET,
    "patients": PATIENTS,
    "analysis_reports": ANALYSIS_REPORTS,
    "biomarker_results": BIOMARKER_RESULTS,
    "submissions": SUBMISSIONS,
    "request_log": REQUEST_LOG,
    "metric_samples": METRIC_SAMPLES,
    "object_manifest": OBJECT_MANIFEST,
    "patient_updates": PATIENT_UPDATES,
    "extended_results": EXTENDED_RESULTS,
    "report_files": REPORT_FILES,
}

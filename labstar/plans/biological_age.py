"""Biological age from nine blood markers and the age in years.

The estimate is the published phenotypic age (Levine et al., 2018): a Gompertz
mortality score over the markers, turned into the age at which the reference
population has the same mortality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labstar.operators.rows import once_per_id

# Marker: (factor from the stored unit to the model's unit, weight in the model).
MARKERS = {
    "albumin": (10.0, -0.0336),  # g/dL to g/L
    "creatinine": (88.42, 0.0095),  # mg/dL to umol/L
    "glucose, fasting": (0.0555, 0.1953),  # mg/dL to mmol/L
    "hs-crp": (0.1, 0.0954),  # mg/L to mg/dL; enters as its logarithm
    "lymphocytes": (1.0, -0.0120),  # %
    "mcv": (1.0, 0.0268),  # fL
    "rdw": (1.0, 0.3306),  # %
    "alkaline phosphatase": (1.0, 0.00188),  # U/L
    "white blood cells": (1.0, 0.0554),  # 10^3/uL
}
AGE_WEIGHT, INTERCEPT = 0.0804, -19.907
# Ten-year hazard of the mortality model, and the reference population's age curve.
HAZARD = 1.51714 / 0.0076927
CURVE_START, CURVE_FACTOR, CURVE_SLOPE = 141.50225, 0.00553, 0.090165


def biological_age(results: DataFrame, extended: DataFrame, reports: DataFrame, patients: DataFrame) -> DataFrame:
    """Per report with all nine markers and a patient of known age, the estimated biological age.

    Marker names are compared without case and surrounding blanks. Repeated markers
    are averaged; values that are missing or not positive cannot be measurements and
    are left out. ``stored_age`` is the report's own biological_age.
    """
    marker = F.lower(F.trim("biomarker_name"))
    columns = ["id", "report_id", "biomarker_name", "value", "unit"]
    stored = results.select(columns).unionByName(extended.select(columns)).where(marker.isin(*MARKERS) & (F.col("value") > 0))
    value = F.col("value").cast("double")
    measured = once_per_id(stored).select("report_id", marker.alias("marker"), value.alias("value"), "unit")
    per_liter = (F.col("marker") == "albumin") & F.coalesce(F.lower("unit") == "g/l", F.lit(False))
    measured = measured.withColumn("value", F.when(per_liter, F.col("value") / 10).otherwise(F.col("value")))
    means = measured.groupBy("report_id").agg(
        *[F.avg(F.when(F.col("marker") == name, F.col("value"))).alias(name) for name in MARKERS]
    )
    score = F.lit(INTERCEPT) + F.col("age") * AGE_WEIGHT
    for name, (factor, weight) in MARKERS.items():
        scaled = F.col(f"`{name}`") * factor
        score += (F.log(scaled) if name == "hs-crp" else scaled) * weight
    estimate = CURVE_START + (F.log(F.lit(CURVE_FACTOR * HAZARD)) + score) / CURVE_SLOPE
    owners = reports.select(F.col("id").alias("report_id"), "patient_id", F.col("biological_age").alias("stored_age"))
    ages = patients.where("age BETWEEN 0 AND 120").select(F.col("id").alias("patient_id"), "age")
    return (
        means.join(owners, "report_id")
        .join(ages, "patient_id")
        .select("report_id", "patient_id", "age", F.round(estimate, 2).alias("estimated_age"), "stored_age")
        .where("estimated_age IS NOT NULL")
    )

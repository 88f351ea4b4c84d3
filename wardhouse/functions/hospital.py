"""Hospital business rules, defined as column expressions over the operational schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.schema import INPATIENT_TYPES

# Stays longer than this many days require a review.
LONG_STAY_DAYS = 14


def stay_length() -> Column:
    """Return the length of stay in days, or null for open visits. Zero and negative values are kept as recorded."""
    return F.datediff("discharge_date", "admit_date")


def is_open() -> Column:
    return F.col("discharge_date").isNull()


def is_inpatient() -> Column:
    """Return whether the visit has an inpatient type, meaning it occupies a bed."""
    return F.col("visit_type").isin(*INPATIENT_TYPES)


def is_recovered() -> Column:
    return F.col("status") == "Recovered"


def is_readmitted() -> Column:
    """Return whether staff recorded a readmission. The status may not match the patient's later stays."""
    return F.col("status") == "Readmitted"


def is_deceased() -> Column:
    return F.col("status") == "Deceased"


def prescription_cost() -> Column:
    """Return the dosage multiplied by the cost per mg. The prescription's duration is not factored in."""
    return F.col("dosage_mg") * F.col("unit_cost")

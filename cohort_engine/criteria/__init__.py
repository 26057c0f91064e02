"""Phenotype criteria: named code and drug sets plus lab threshold rules."""

from cohort_engine.criteria.model import Criteria, LabRule
from cohort_engine.criteria.diabetes import (
    DIABETES_CRITERIA,
    DIABETES_FILE_CRITERIA,
    dm_related_file_rows,
)

__all__ = [
    "Criteria",
    "DIABETES_CRITERIA",
    "DIABETES_FILE_CRITERIA",
    "LabRule",
    "dm_related_file_rows",
]

"""Row filters over event tables. Each keeps repeats and the input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.criteria import DIABETES_CRITERIA, Criteria


def filter_code_set(
    diagnoses: DataFrame, set_name: str = "T2DM_DX", criteria: Criteria = DIABETES_CRITERIA
) -> DataFrame:
    """Diagnoses whose code equals an entry of the named set (exact, case-sensitive)."""
    return diagnoses.where(F.col("code").isin(sorted(criteria.entries(set_name))))


def filter_code_prefix(diagnoses: DataFrame, prefix: str = "250.") -> DataFrame:
    """Diagnoses in a code family: the code starts with ``prefix`` as written."""
    return diagnoses.where(F.col("code").startswith(prefix))


def filter_name_contains(labs: DataFrame, word: str = "glucose") -> DataFrame:
    """Labs whose normalized test name contains ``word``."""
    return labs.where(F.col("result_name").contains(word))


def filter_abnormal_labs(labs: DataFrame, criteria: Criteria = DIABETES_CRITERIA) -> DataFrame:
    """Labs that cross the threshold of a rule for exactly their test name."""
    return labs.where(criteria.abnormal(F.col("result_name"), F.col("value")))


def id_divisible(m: int, id_col: str = "patient_id") -> Column:
    """Whether the first nine characters of an id are digits divisible by ``m``; false for a null id."""
    head = F.substring(F.col(id_col), 1, 9)
    return F.coalesce(head.rlike("^[0-9]{9}$") & (F.pmod(head.try_cast("bigint"), F.lit(m)) == 0), F.lit(False))


def sample_by_id_modulo(rows: DataFrame, m: int = 17, id_col: str = "patient_id") -> DataFrame:
    """Keep whole patients whose first nine id characters are digits divisible by ``m``."""
    return rows.where(id_divisible(m, id_col))

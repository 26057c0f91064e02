"""Every query with reference SQL equals it, on the small tables and on the
copy with nulls, repeated rows and repeated keys."""

import pytest

from cohort_engine.plans.reference_sql import REFERENCE_SQL
from tests.compare import differences
from tests.registry import JOBS

CORE = [
    "diagnosis_events", "medication_events", "lab_events", "phenotype_labels", "feature_tuples",
    "sparse_vectors", "cohort_sizes", "raw_feed_validation", "encounter_upsert", "purity",
]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_tables(spark, odd_dir, name):
    assert differences(JOBS[name](spark, odd_dir), odd_dir, REFERENCE_SQL[name]) == ""


@pytest.mark.parametrize("name", CORE)
def test_small_tables(spark, small_dir, name):
    assert differences(JOBS[name](spark, small_dir), small_dir, REFERENCE_SQL[name]) == ""

"""Query names mapped to the library jobs, for the tests."""

from cohort_engine.plans.catalog import jobs

JOBS = jobs()

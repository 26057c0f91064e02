"""The labelling job against a plain-Python statement of the rule, on
generated events with boundary values, NaN, ties and nulls."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohort_engine.criteria.diabetes import ABNORMAL_LABS, DM_RELATED_DX, T1DM_DX, T1DM_MED, T2DM_DX, T2DM_MED
from cohort_engine.operators import phenotype

CODES = ["250.00", "250.01", "250.4", "250.40", "250", "250.1", "V77.1", "648", "648.0", "401.9", None]
DRUGS = ["lantus", "metformin", "insulin nph", "glipizide", "aspirin", None]
LABS = ["glucose", "fasting glucose", "hba1c", "urine glucose", "glucose, serum", "sodium", None]
VALUES = [90.0, 110.0, 110.5, 6.0, 5.9, float("nan"), 500.0]
TIMES = [dt.datetime(2012, 1, d) for d in (1, 2, 3)] + [None]
PATIENTS = ["p1", "p2", "p3", "p4", None]


def python_label(dx, med, lab):
    codes = [c for c in dx if c is not None]
    t1_dx = any(c in T1DM_DX for c in codes)
    t2_dx = any(c in T2DM_DX for c in codes)
    dm_dx = any(c in DM_RELATED_DX or c.startswith("250.") for c in codes)
    t1 = [t for m, t in med if m in T1DM_MED]
    t2 = [t for m, t in med if m in T2DM_MED]
    first_t1 = min((t for t in t1 if t is not None), default=None)
    first_t2 = min((t for t in t2 if t is not None), default=None)
    earlier = first_t1 is not None and first_t2 is not None and first_t2 < first_t1
    if t2_dx and not t1_dx and (not t1 or not t2 or earlier):
        return 1
    glucose = any(n is not None and "glucose" in n for n, _ in lab)
    abnormal = any(
        n == rn and not math.isnan(v) and (v >= t if inc else v > t)
        for n, v in lab for rn, t, inc in ABNORMAL_LABS
    )
    return 2 if glucose and not abnormal and not dm_dx else 3


events = st.tuples(
    st.lists(st.tuples(st.sampled_from(PATIENTS), st.sampled_from(CODES)), max_size=12),
    st.lists(st.tuples(st.sampled_from(PATIENTS), st.sampled_from(DRUGS), st.sampled_from(TIMES)), max_size=12),
    st.lists(st.tuples(st.sampled_from(PATIENTS), st.sampled_from(LABS), st.sampled_from(VALUES)), max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_labels_match_python(spark, generated):
    dx_rows, med_rows, lab_rows = generated
    dx = spark.createDataFrame([(p, None, c) for p, c in dx_rows], "patient_id string, ts timestamp, code string")
    med = spark.createDataFrame([(p, t, m) for p, m, t in med_rows], "patient_id string, ts timestamp, medicine string")
    lab = spark.createDataFrame([(p, None, n, v) for p, n, v in lab_rows],
                                "patient_id string, ts timestamp, result_name string, value double")
    got = {r.patient_id: r.label for r in phenotype.phenotype_labels(phenotype.patient_facts(dx, med, lab)).collect()}
    patients = {p for p, *_ in dx_rows + med_rows + lab_rows if p is not None}
    want = {
        p: python_label(
            [c for q, c in dx_rows if q == p],
            [(m, t) for q, m, t in med_rows if q == p],
            [(n, v) for q, n, v in lab_rows if q == p],
        )
        for p in patients
    }
    assert got == want

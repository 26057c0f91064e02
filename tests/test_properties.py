"""Property tests: column functions against plain Python on generated texts."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohort_engine.functions import normalize_name, parse_number

# Unicode White_Space, the characters the normalisation strips.
WHITE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def python_number(s):
    if s is None:
        return None
    t = s.replace(",", "").strip(WHITE)
    if DECIMAL.fullmatch(t):
        return float(t)
    if t.lower() == "nan":
        return float("nan")
    return None


texts = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789.,+-eE naNN<>x") + list(WHITE[:6])), max_size=12),
    st.builds(lambda a, b: f"{a:,}.{b}", st.integers(0, 10**7), st.integers(0, 99)),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(parse_number("x")).collect()]
    for v, g in zip(values, got):
        want = python_number(v)
        if want is None:
            assert g is None, v
        elif math.isnan(want):
            assert g is not None and math.isnan(g), v
        else:
            assert g == want, v


names = st.text(alphabet=st.sampled_from(list("AbCdé, .-1") + list(WHITE[:8])), max_size=10)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=40))
def test_normalize_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(normalize_name("x"), normalize_name(normalize_name(F.col("x")))).collect()
    assert [r[0] for r in got] == [v.strip(WHITE).lower() for v in values]
    assert all(r[0] == r[1] for r in got)

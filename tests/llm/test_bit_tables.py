"""Tables of bits rule out most other codes, however many they hold."""

import numpy as np

from cohort_engine.llm.bit_tables import bit_table, may_hold


def test_a_table_of_many_codes_rules_out_most_others(spark):
    table = bit_table(spark.range(16_000_000).selectExpr("xxhash64(id) as code"))
    others = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 100_000).view(np.uint64)
    assert may_hold(table, others).mean() < 0.08
    held = [r.code for r in spark.range(1000).selectExpr("xxhash64(id) as code").collect()]
    assert may_hold(table, np.array(held).view(np.uint64)).all()

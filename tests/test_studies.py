"""Criteria tables, the cohort registry, matched pairs, growth and prediction on
small made-up events, with the expected rows written out or worked out by brute force."""

import random
from datetime import datetime, timedelta

import pytest

from cohort_engine.criteria import Criteria, LabRule
from cohort_engine.operators import criteria_tables, growth, matched_pairs, metrics, phenotype, prediction
from cohort_engine.operators.events import events_long
from cohort_engine.operators.ranking import ranked_within

DX = "patient_id string, ts timestamp, code string"
MED = "patient_id string, ts timestamp, medicine string"
LAB = "patient_id string, ts timestamp, result_name string, value double"
#: A small rule made up for the tests, with a prefix and two rules for one lab test.
SMALL = Criteria(
    exact={
        "T1DM_DX": frozenset({"1.0"}), "T2DM_DX": frozenset({"2.0", "2.1"}), "DM_RELATED_DX": frozenset({"3.0"}),
        "T1DM_MED": frozenset({"insulin", "lantus"}), "T2DM_MED": frozenset({"metformin", "actos", "unused"}),
    },
    prefixes={"DM_RELATED_DX": frozenset({"2."})},
    lab_rules=(LabRule("glucose", 110.0, False), LabRule("glucose", 200.0, True), LabRule("hba1c", 6.0, True)),
)


def day(n: int) -> datetime:
    return datetime(2012, 1, 1) + timedelta(days=n)


def tables(spark, dx, med, lab):
    return spark.createDataFrame(dx, DX), spark.createDataFrame(med, MED), spark.createDataFrame(lab, LAB)


@pytest.fixture(scope="module")
def random_events(spark):
    """Events of 150 patients, some without patient, time or name."""
    pick = random.Random(4)
    who = lambda: pick.choice([None, *[f"p{n:03}" for n in range(150)]])
    when = lambda: pick.choice([None, *[day(n) for n in range(300)]])
    dx = [(who(), when(), pick.choice(["1.0", "2.0", "2.1", "2.7", "3.0", "9.9", "9.8", "9.7", None])) for _ in range(250)]
    med = [(who(), when(), pick.choice(["insulin", "lantus", "metformin", "actos", "aspirin", None])) for _ in range(250)]
    lab = [(who(), when(), pick.choice(["glucose", "fasting glucose", "hba1c", None]), pick.choice([5.0, 6.0, 110.0, 111.0, 250.0, float("nan")])) for _ in range(400)]
    return dx, med, lab


def hits(spark, events):
    sets, rules = SMALL.sets_table(spark), SMALL.rules_table(spark)
    names = events[0].selectExpr("code as name").union(events[1].selectExpr("medicine as name"))
    entries = criteria_tables.matching_entries(names, sets)
    return criteria_tables.criteria_hits(*events, entries, rules), criteria_tables.criteria_entries(sets, rules)


def without(name: str, entry: str) -> Criteria:
    """``SMALL`` with one criterion taken out."""
    drop = lambda sets: {s: frozenset(e for e in entries if (s, e) != (name, entry.rstrip("*"))) for s, entries in sets.items()}
    exact, prefixes = (SMALL.exact, drop(SMALL.prefixes)) if entry.endswith("*") else (drop(SMALL.exact), SMALL.prefixes)
    rules = tuple(r for r in SMALL.lab_rules if (name, entry) != ("ABNORMAL_LAB", r.result_name))
    return Criteria(exact, prefixes, rules)


def test_criteria_matches_count_events_and_patients(spark):
    events = tables(
        spark,
        [("a", day(1), "2.0"), ("a", day(2), "2.0"), ("b", None, "2.1"), (None, day(1), "2.1"), ("b", day(1), None)],
        [("a", day(1), "actos"), ("a", day(1), "Actos")],
        [("a", day(1), "glucose", 110.0), ("a", day(1), "glucose", 250.0), ("b", day(1), "glucose", 111.0), ("b", day(1), "hba1c", float("nan"))],
    )
    found = {(r.set_name, r.entry): (r.events, r.patients) for r in criteria_tables.criteria_matches(*hits(spark, events)).collect()}
    seen = {k: v for k, v in found.items() if v != (0, 0)}
    assert len(found) == 12 and seen == {
        ("T2DM_DX", "2.0"): (2, 1), ("T2DM_DX", "2.1"): (2, 1), ("DM_RELATED_DX", "2.*"): (4, 2), ("T2DM_MED", "actos"): (1, 1), ("ABNORMAL_LAB", "glucose"): (2, 2),
    }


def test_labels_from_criteria_tables_equal_those_from_code(spark, random_events):
    events = tables(spark, *random_events)
    labelled = criteria_tables.labelled_hits(hits(spark, events)[0])
    got = {r.patient_id: r.label for r in labelled.collect()}
    assert got == {r.patient_id: r.label for r in phenotype.patient_facts(*events, SMALL).collect()}
    assert set(got.values()) == {1, 2, 3}


def test_criteria_impact_equals_labelling_again(spark, random_events):
    events = tables(spark, *random_events)
    found, criteria = hits(spark, events)
    impact = criteria_tables.criteria_impact(criteria_tables.labelled_hits(found), criteria).collect()
    labels = lambda rule: {r.patient_id: r.label for r in phenotype.patient_facts(*events, rule).collect()}
    before = labels(SMALL)
    assert len(impact) == 12 and sum(r.relabelled for r in impact) > 10
    for row in impact:
        after = labels(without(row.set_name, row.entry))
        changed = sum(after[p] != before[p] for p in before)
        assert (row.relabelled, row.cases, row.controls) == (changed, *[list(after.values()).count(k) for k in (1, 2)]), row


def test_registry_tells_how_and_when_patients_qualified(spark):
    events = tables(
        spark,
        [("a", day(9), "2.0"), ("a", day(5), "2.1"), ("b", day(1), "2.0"), ("c", day(1), "2.0"), ("c", day(2), "1.0"), ("e", None, "2.0")],
        [("b", day(3), "insulin"), ("b", day(2), "metformin"), ("a", None, "metformin")],
        [("d", day(7), "fasting glucose", 90.0), ("d", day(4), "glucose", 90.0), ("d", day(2), "hba1c", 5.0), ("f", None, "hba1c", 5.0)],
    )
    got = {r[0]: tuple(r[1:]) for r in matched_pairs.cohort_registry(*events, SMALL).collect()}
    assert got == {
        "a": (1, "no_t1_med", day(5), day(5), day(9), 3),
        "b": (1, "t2_med_first", day(1), day(1), day(3), 3),
        "c": (3, "other", None, day(1), day(2), 2),
        "d": (2, "control", day(4), day(2), day(7), 3),
        "e": (1, "no_t1_med", None, None, None, 1),
        "f": (3, "other", None, None, None, 1),
    }


def test_large_groups_are_ranked_in_several_tasks(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 50 = 0, 'small', 'large') as kind", "lpad(id, 6, '0') as name").repartition(7)
    ranked = ranked_within(rows, ["kind"], "name")
    got = ranked.selectExpr("kind", "name", "rank", "id").collect()
    for kind in ("small", "large"):
        own = sorted((r.name, r["rank"]) for r in got if r.kind == kind)
        assert [rank for _, rank in own] == list(range(1, len(own) + 1))
    assert ranked_within(rows.where("false"), ["kind"], "name").count() == 0


def test_each_case_gets_the_control_at_its_own_place(spark):
    schema = matched_pairs.REGISTRY_SCHEMA
    person = lambda name, label, first, events, index=day(50): (name, label, "", index, first, first, events)
    people = [
        person("c2", 1, day(1), 4), person("c1", 1, day(2), 7), person("c3", 1, day(3), 5), person("c4", 1, day(1), 8), person("c5", 1, day(1), 4, None),
        person("k9", 2, day(9), 6), person("k8", 2, day(300), 5, None), person("k1", 2, day(400), 5), person("k0", 2, None, 4), person("o1", 3, day(1), 4),
    ]
    pairs = matched_pairs.matched_controls(spark.createDataFrame(people, schema)).collect()
    assert {(r.case_id, r.control_id) for r in pairs} == {("c1", "k8"), ("c2", "k9"), ("c3", None), ("c4", None)}
    assert {r.index_ts for r in pairs} == {day(50)}


@pytest.fixture(scope="module")
def baseline(spark):
    events = tables(
        spark,
        [("c1", day(1), "9.9"), ("c1", day(1), "9.9"), ("c1", day(10), "9.9"), ("k1", day(2), "9.9"), ("k1", None, "9.9"), ("c2", day(1), "9.9"), ("x", day(1), "9.9"), ("c1", day(3), None)],
        [("k1", day(9), "aspirin"), ("c3", day(1), "aspirin")],
        [("c1", day(3), "hba1c", 5.0), ("c1", day(4), "hba1c", 6.0), ("c1", day(4), "hba1c", float("nan")), ("k2", day(4), "aspirin", 1.0)],
    )
    pairs = spark.createDataFrame([("c1", "k1", day(10)), ("c2", "k2", day(5)), ("c3", None, day(5))], "case_id string, control_id string, index_ts timestamp")
    return matched_pairs.baseline_features(pairs, events_long(*events))


def test_baseline_features_end_before_the_diagnosis(baseline):
    assert {tuple(r) for r in baseline.collect()} == {
        ("c1", "c1", 1, "diagnosis", "9.9", 2.0), ("c1", "k1", 2, "diagnosis", "9.9", 1.0), ("c1", "k1", 2, "medication", "aspirin", 1.0),
        ("c1", "c1", 1, "lab", "hba1c", 5.5), ("c2", "c2", 1, "diagnosis", "9.9", 1.0), ("c2", "k2", 2, "lab", "aspirin", 1.0),
    }


def test_early_signs_count_pairs(baseline):
    assert {tuple(r) for r in matched_pairs.early_signs(baseline).collect()} == {
        ("diagnosis", "9.9", 1, 1, 0, None, 1.0), ("medication", "aspirin", 0, 0, 1, 0.0, 1.0), ("lab", "hba1c", 0, 1, 0, None, 1.0), ("lab", "aspirin", 0, 0, 1, 0.0, 1.0),
    }


def test_cohorts_grow_and_shrink_month_by_month(spark):
    at = lambda month, d=3: datetime(2012, month, d)
    events = tables(
        spark,
        [("a", at(3), "2.0"), ("a", at(7), "1.0"), ("b", None, "2.0")],
        [("b", at(5), "aspirin")],
        [("a", at(1), "glucose", 90.0), ("b", at(1, 9), "hba1c", 5.0), ("c", at(3), "glucose", 90.0)],
    )
    got = {(r.month.month, r.label): (r.patients, r.joined, r.gone) for r in growth.cohort_growth(*events, SMALL).collect()}
    assert got == {
        (1, 1): (0, 0, 0), (1, 2): (1, 1, 0), (1, 3): (1, 1, 0),
        (3, 1): (1, 1, 0), (3, 2): (1, 1, 1), (3, 3): (1, 0, 0),
        (5, 1): (1, 0, 0), (5, 2): (1, 0, 0), (5, 3): (1, 0, 0),
        (7, 1): (0, 0, 1), (7, 2): (1, 0, 0), (7, 3): (2, 1, 0),
    }


def made_up_baseline(spark, people):
    rows = []
    for n in range(people):
        case, held_out = n % 2 == 0, n % 5 == 0
        rows.append((f"p{n:03}", 1 if case else 2, "lab", "hba1c", 6.5 + n % 3 / 10 if case else 5.0 + n % 3 / 10, held_out))
        rows.append((f"p{n:03}", 1 if case else 2, "diagnosis", f"9.{n % 4}", 1.0 + n % 2, held_out))
        if held_out:
            rows.append((f"p{n:03}", 1 if case else 2, "diagnosis", "only held out", 1.0, held_out))
    return spark.createDataFrame(rows, "patient_id string, label int, domain string, feature string, value double, held_out boolean")


def test_prediction_tells_planted_cases_from_controls(spark, tmp_path):
    baseline = made_up_baseline(spark, 120)
    scored, area = prediction.predict_cases(baseline, str(tmp_path / "a"))
    got = scored.collect()
    assert len(got) == 24 and area == 1.0 and all((r.probability > 0.5) == (r.label == 1) for r in got)
    # The labels of held-out patients change no probability.
    turned = baseline.selectExpr("patient_id", "if(held_out, 3 - label, label) as label", "domain", "feature", "value", "held_out")
    again, _ = prediction.predict_cases(turned, str(tmp_path / "b"))
    assert {r.patient_id: r.probability for r in again.collect()} == {r.patient_id: r.probability for r in got}


def test_nothing_is_predicted_from_one_label(spark, tmp_path):
    scored, area = prediction.predict_cases(made_up_baseline(spark, 40).where("held_out or label = 1"), str(tmp_path / "c"))
    assert area is None and {r.probability for r in scored.collect()} == {None}


def test_cluster_profile_compares_shares(spark):
    clusters = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1)], "patient_id string, cluster int")
    tuples = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 5.0), ("c", "x", 1.0), ("d", "y", 1.0)], "patient_id string, feature string, value double")
    got = {tuple(r) for r in metrics.cluster_profile(clusters, tuples).collect()}
    assert got == {(0, "x", 2, 2, 1.0, 1 / 0.75), (1, "x", 2, 1, 0.5, 0.5 / 0.75), (1, "y", 2, 1, 0.5, 2.0)}

"""Criteria kept in tables: which events match them, and how labels depend on each.

The code and drug sets are rows ``(set_name, code, match_type)`` and the lab
rules rows ``(result_name, threshold, inclusive)``. Events are joined to them,
so the criteria may grow without passing through the driver. A criterion is
named by its set and its ``entry``: the code or drug as written, a prefix
followed by ``*``, or the name of the lab test.

Everything is worked out from one table of hits, a row per patient and
criterion. A very active patient or a very common code is folded into few rows
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.operators.phenotype import CASE, CONTROL, GLUCOSE_WORD, case_path_expr, label_expr

DIAGNOSIS_FLAGS = {"T1DM_DX": "t1_dx", "T2DM_DX": "t2_dx", "DM_RELATED_DX": "dm_dx"}
MEDICATION_FLAGS = {"T1DM_MED": "t1_med", "T2DM_MED": "t2_med"}
LAB_SET = "ABNORMAL_LAB"
#: The flag of the labelling rule that each set raises.
FLAG_OF_SET = {**DIAGNOSIS_FLAGS, **MEDICATION_FLAGS, LAB_SET: "abnormal"}
FIRST_ORDER_OF_SET = {"T1DM_MED": "first_t1", "T2DM_MED": "first_t2"}


def criteria_entries(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """All criteria of both tables as ``(set_name, entry)``, each once."""
    entry = F.when(F.col("match_type") == "prefix", F.concat("code", F.lit("*"))).otherwise(F.col("code"))
    labs = rules.select(F.lit(LAB_SET).alias("set_name"), F.col("result_name").alias("entry"))
    return sets.select("set_name", entry.alias("entry")).unionByName(labs).distinct()


def matching_entries(names: DataFrame, sets: DataFrame) -> DataFrame:
    """The entries that each distinct ``name`` equals or starts with: ``(name, set_name, entry)``.

    Every name is looked up whole and by all its beginnings, so that one equality
    join finds exact entries and prefixes together.
    """
    key = lambda kind, text: F.struct(F.lit(kind).alias("match_type"), text.alias("code"))
    beginnings = F.transform(F.sequence(F.lit(0), F.length("name")), lambda n: key("prefix", F.substring("name", F.lit(1), n)))
    keys = F.concat(F.array(key("exact", F.col("name"))), beginnings)
    looked_up = names.where("name is not null").distinct().select("name", F.inline(keys))
    entry = F.when(F.col("match_type") == "prefix", F.concat("code", F.lit("*"))).otherwise(F.col("code"))
    return looked_up.join(sets.distinct(), ["match_type", "code"]).select("name", "set_name", entry.alias("entry"))


def laxest_rules(rules: DataFrame) -> DataFrame:
    """One rule per test: of several, the one that every value crossing another crosses too."""
    return rules.groupBy("result_name").agg(F.min(F.struct("threshold", (~F.col("inclusive")).alias("strict"))).alias("rule"))


def criteria_hits(diagnoses: DataFrame, medications: DataFrame, labs: DataFrame, entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Per patient and criterion, the ``events`` that match it and the first of their times.

    ``entries`` comes from :func:`matching_entries`. Events that match nothing
    are counted under a null criterion, so every patient has a row; ``glucose``
    tells whether one of the row's events is a glucose test. Null patients are
    kept as a patient of their own.
    """
    no_test = F.lit(False).alias("glucose")

    def named(events: DataFrame, column: str, flags: dict[str, str]) -> DataFrame:
        own = entries.where(F.col("set_name").isin(list(flags))).withColumnRenamed("name", column)
        return events.join(own, column, "left").select("patient_id", "set_name", "entry", "ts", no_test)

    test, value = F.col("result_name"), F.col("value")
    crossed = ~F.isnan(value) & F.when(F.col("rule.strict"), value > F.col("rule.threshold")).otherwise(value >= F.col("rule.threshold"))
    tests = labs.join(laxest_rules(rules), "result_name", "left").select(
        "patient_id",
        F.when(crossed, F.lit(LAB_SET)).alias("set_name"),
        F.when(crossed, test).alias("entry"),
        "ts",
        F.coalesce(test.contains(GLUCOSE_WORD), F.lit(False)).alias("glucose"),
    )
    rows = named(diagnoses, "code", DIAGNOSIS_FLAGS).unionByName(named(medications, "medicine", MEDICATION_FLAGS)).unionByName(tests)
    return rows.groupBy("patient_id", "set_name", "entry").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.bool_or("glucose").alias("glucose")
    )


def criteria_matches(hits: DataFrame, criteria: DataFrame) -> DataFrame:
    """Per criterion of :func:`criteria_entries`, its events and distinct non-null patients, zeros included."""
    found = hits.where("set_name is not null").groupBy("set_name", "entry").agg(
        F.sum("events").alias("events"), F.count("patient_id").alias("patients")
    )
    return criteria.join(found, ["set_name", "entry"], "left").select(
        "set_name", "entry", F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("patients", F.lit(0)).alias("patients")
    )


def labelled_hits(hits: DataFrame) -> DataFrame:
    """One row per non-null patient: the facts and the label of the rule, and ``hits``,
    the patient's criteria with their first times (no more than there are criteria)."""
    of = lambda name: F.col("set_name") == name
    flags = [F.coalesce(F.bool_or(of(name)), F.lit(False)).alias(flag) for name, flag in FLAG_OF_SET.items()]
    orders = [F.min(F.when(of(name), F.col("first_ts"))).alias(order) for name, order in FIRST_ORDER_OF_SET.items()]
    hit = F.when(F.col("set_name").isNotNull(), F.struct("set_name", "entry", "first_ts"))
    facts = hits.where("patient_id is not null").groupBy("patient_id").agg(
        *flags, *orders, F.bool_or("glucose").alias("glucose"), F.collect_list(hit).alias("hits")
    )
    return facts.withColumn("case_path", case_path_expr()).withColumn("label", label_expr())


def criteria_impact(labelled: DataFrame, criteria: DataFrame) -> DataFrame:
    """How the labels change when one criterion alone is taken out, for every criterion.

    A patient's label can only depend on criteria the patient has hits of. So
    each hit is taken out in turn: the flag of its set stays up if another hit
    of the set remains, and the first order becomes that of the remaining hits.
    ``relabelled`` counts the changed labels; ``cases`` and ``controls`` are the
    cohorts that result. ``labelled`` comes from :func:`labelled_hits` and should
    be a written table, as it is read twice.
    """
    hit = labelled.withColumnRenamed("label", "before").select("*", F.inline("hits"))
    rest = F.filter("hits", lambda h: (h["set_name"] == F.col("set_name")) & (h["entry"] != F.col("entry")))
    without = hit.withColumn("rest", rest)
    out = lambda name, new, old: F.when(F.col("set_name") == name, new).otherwise(F.col(old))
    without = without.withColumns(
        {flag: out(name, F.size("rest") > 0, flag) for name, flag in FLAG_OF_SET.items()}
        | {order: out(name, F.array_min("rest.first_ts"), order) for name, order in FIRST_ORDER_OF_SET.items()}
    ).withColumn("case_path", case_path_expr()).withColumn("after", label_expr())
    change = lambda label: F.sum((F.col("after") == label).cast("long") - (F.col("before") == label).cast("long"))
    changes = without.groupBy("set_name", "entry").agg(
        F.count_if(F.col("after") != F.col("before")).alias("relabelled"), change(CASE).alias("cases"), change(CONTROL).alias("controls")
    )
    now = labelled.agg(F.count_if(F.col("label") == CASE).alias("cases"), F.count_if(F.col("label") == CONTROL).alias("controls")).first()
    total = lambda name: (F.coalesce(name, F.lit(0)) + F.lit(now[name])).cast("long").alias(name)
    return criteria.join(changes, ["set_name", "entry"], "left").select(
        "set_name", "entry", F.coalesce("relabelled", F.lit(0)).alias("relabelled"), total("cases"), total("controls")
    )

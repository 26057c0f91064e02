"""Names in the data that a labelling criterion misses only for their spelling.

Names and criteria are brought together by equality joins on parts that close
spellings must share, and only then compared in full, so neither side is ever
compared with all of the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_engine.operators.criteria_tables import DIAGNOSIS_FLAGS, LAB_SET, MEDICATION_FLAGS

DOMAIN_OF_SET = {**dict.fromkeys(DIAGNOSIS_FLAGS, "diagnosis"), **dict.fromkeys(MEDICATION_FLAGS, "medication"), LAB_SET: "lab"}
#: Characters that may be inserted, deleted or replaced between a name and an entry.
TYPOS = 2
KINDS = ("format", "part", "typo")
_LETTER = r"[\p{L}\p{N}]"


def name_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct patients of every name of a long event table: ``(domain, name, events, patients)``."""
    by_patient = events.where("name is not null").groupBy("domain", "name", "patient_id").agg(F.count(F.lit(1)).alias("n"))
    return by_patient.groupBy("domain", "name").agg(F.sum("n").alias("events"), F.count("patient_id").alias("patients"))


def _plain(text: str) -> Column:
    """Only the letters and digits, in lower case."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({_LETTER}+)"), F.lit(1))


def _segment(length: Column, k: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of the k-th of ``TYPOS + 1`` segments of a text."""
    start = F.floor(length * k / (TYPOS + 1)).cast("int")
    return start, F.floor(length * (k + 1) / (TYPOS + 1)).cast("int") - start


def _similar(names: DataFrame, entries: DataFrame) -> DataFrame:
    """Pairs of a name and an entry within ``TYPOS`` edits.

    An entry is cut into one segment more than edits are allowed, so one of them
    stays whole and moves by no more than the edits.
    """
    segments = F.explode(F.sequence(F.lit(0), F.lit(TYPOS))).alias("k")
    near = lambda c: F.sequence(F.greatest(c - TYPOS, F.lit(0)), c + TYPOS)
    start, size = _segment(F.col("m"), F.col("k"))
    parts = entries.select("*", F.length("bare").alias("m")).select("*", segments)
    parts = parts.select("domain", "set_name", "entry", "bare", "m", "k", F.substring("bare", start + 1, size).alias("part"))
    # Names differ in length from the entries they resemble by no more than the edits.
    keyed = names.select("domain", "name", F.explode(near(F.length("name"))).alias("m")).select("*", segments)
    keyed = keyed.select("*", F.explode(near(start)).alias("at")).where(F.col("at") + size <= F.length("name"))
    keyed = keyed.select("domain", "name", "m", "k", F.substring("name", F.col("at") + 1, size).alias("part")).distinct()
    return keyed.join(parts, ["domain", "m", "k", "part"]).where(F.levenshtein("name", "bare", TYPOS) >= 0)


def criteria_near_misses(names: DataFrame, criteria: DataFrame) -> DataFrame:
    """Names close to an entry of a criteria set that holds no entry equal to them.

    ``names`` comes from :func:`name_counts` and should be a written table;
    ``criteria`` has the exact entries as ``(set_name, entry)``. ``kind`` is the
    first that holds: ``format`` (equal but for case and characters other than
    letters and digits), ``part`` (the entry stands in the name as whole words)
    or ``typo`` (at most two characters inserted, deleted or replaced).
    Diagnosis codes are only compared for their format, as close codes mean
    different things.
    """
    domain = reduce(lambda c, item: c.when(F.col("set_name") == item[0], item[1]), DOMAIN_OF_SET.items(), F.when(F.lit(False), ""))
    entries = criteria.select(domain.alias("domain"), "set_name", "entry", F.regexp_replace("entry", r"(?U)^\s+|\s+$", "").alias("bare"))
    found = lambda pairs, kind: pairs.select("domain", "set_name", "entry", "name", F.lit(KINDS.index(kind)).alias("kind"))

    only = names.select("domain", "name")
    same = only.withColumn("plain", _plain("name")).join(entries.withColumn("plain", _plain("entry")), ["domain", "plain"])
    texts, spelled = only.where("domain != 'diagnosis'"), entries.where("domain != 'diagnosis' and bare != ''")
    # An entry that stands in a name as whole words shares its first word with it.
    words = texts.select("*", F.explode(F.array_distinct(_words("name"))).alias("word"))
    literal = F.replace("bare", F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    quoted = F.concat(F.lit(rf"(?<!{_LETTER})\Q"), literal, F.lit(rf"\E(?!{_LETTER})"))
    within = words.join(spelled.withColumn("word", F.get(_words("bare"), F.lit(0))), ["domain", "word"]).where(F.rlike("name", quoted))

    pairs = found(same, "format").unionByName(found(within, "part")).unionByName(found(_similar(texts, spelled), "typo"))
    best = pairs.groupBy("domain", "set_name", "entry", "name").agg(F.min("kind").alias("kind"))
    equal = criteria.select("set_name", F.col("entry").alias("name"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    return best.join(equal, ["set_name", "name"], "left_anti").join(names, ["domain", "name"]).select(
        "set_name", "entry", "name", kind.alias("kind"), "events", "patients"
    )

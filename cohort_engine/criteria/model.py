"""Criteria as data, and their two table forms.

A :class:`Criteria` holds named code sets (exact entries and prefixes) and
lab rules written in code. Operators turn them into literal ``IN`` lists and
comparisons, which Catalyst evaluates as hash-set lookups inside generated code.
Criteria kept in tables, of any size, are joined to the events instead: see
:mod:`cohort_engine.operators.criteria_tables`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

CRITERIA_SETS_SCHEMA = StructType(
    [
        StructField("set_name", StringType(), False),
        StructField("code", StringType(), False),
        StructField("match_type", StringType(), False),
    ]
)
LAB_RULES_SCHEMA = StructType(
    [
        StructField("result_name", StringType(), False),
        StructField("threshold", DoubleType(), False),
        StructField("inclusive", BooleanType(), False),
    ]
)


@dataclass(frozen=True)
class LabRule:
    """A lab is abnormal when its exact name matches and its value crosses."""

    result_name: str
    threshold: float
    inclusive: bool


@dataclass(frozen=True)
class Criteria:
    """Named sets of exact entries and prefixes, plus abnormal-lab rules."""

    exact: dict[str, frozenset[str]]
    prefixes: dict[str, frozenset[str]] = field(default_factory=dict)
    lab_rules: tuple[LabRule, ...] = ()

    def entries(self, set_name: str) -> frozenset[str]:
        return self.exact.get(set_name, frozenset())

    def matches(self, set_name: str, c: Column) -> Column:
        """True when ``c`` equals an entry of the set or starts with one of its
        prefixes; false (never null) otherwise, a null value included."""
        tests = []
        entries = sorted(self.entries(set_name))
        if entries:
            tests.append(c.isin(entries))
        tests += [c.startswith(p) for p in sorted(self.prefixes.get(set_name, frozenset()))]
        if not tests:
            return F.lit(False)
        return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))

    def abnormal(self, name: Column, value: Column) -> Column:
        """True when some rule for exactly this name is crossed. NaN never crosses."""
        tests = [
            (name == r.result_name) & (value >= r.threshold if r.inclusive else value > r.threshold)
            for r in self.lab_rules
        ]
        if not tests:
            return F.lit(False)
        return F.coalesce(reduce(lambda a, b: a | b, tests) & ~F.isnan(value), F.lit(False))

    def with_set(self, set_name: str, entries, prefixes=()) -> "Criteria":
        exact = dict(self.exact)
        exact[set_name] = frozenset(entries)
        pre = dict(self.prefixes)
        pre[set_name] = frozenset(prefixes)
        return Criteria(exact, pre, self.lab_rules)

    def sets_table(self, spark: SparkSession) -> DataFrame:
        """The criteria as ``(set_name, code, match_type)`` rows."""
        rows = [(s, c, "exact") for s, cs in self.exact.items() for c in sorted(cs)]
        rows += [(s, p, "prefix") for s, ps in self.prefixes.items() for p in sorted(ps)]
        return spark.createDataFrame(rows, CRITERIA_SETS_SCHEMA)

    def rules_table(self, spark: SparkSession) -> DataFrame:
        """The lab rules as ``(result_name, threshold, inclusive)`` rows."""
        rows = [(r.result_name, float(r.threshold), r.inclusive) for r in self.lab_rules]
        return spark.createDataFrame(rows, LAB_RULES_SCHEMA)


# One rule line of a criteria text: 'Test name' >= 6.0 (unit and text after it ignored).
RULE_LINE = r"^\s*'([^']+)'\s*(>=|>)\s*([0-9]+(?:\.[0-9]+)?)"


def lab_rules_from_text(lines: DataFrame, lowercase: bool = True) -> DataFrame:
    """Lab rules from the lines of a criteria text (``spark.read.text`` rows).

    Lines such as ``'HbA1c' >= 6.0%`` become ``(result_name, threshold,
    inclusive)``; headings, ``OR`` lines and blanks are skipped, repeats
    collapse. Names are lower-cased to match normalized test names.
    """
    value = F.col("value")
    name = F.regexp_extract(value, RULE_LINE, 1)
    rules = lines.where(value.rlike(RULE_LINE)).select(
        (F.lower(name) if lowercase else name).alias("result_name"),
        F.regexp_extract(value, RULE_LINE, 3).cast("double").alias("threshold"),
        (F.regexp_extract(value, RULE_LINE, 2) == ">=").alias("inclusive"),
    )
    return rules.distinct()


def criteria_sets_from_csv(
    spark: SparkSession, path: str, set_name: str, normalize: bool = False
) -> DataFrame:
    """A criteria set read from a headerless CSV of ``code[,description]`` lines.

    The first column is the entry, kept as text; a trailing ``*`` marks a
    prefix (``250.*`` matches every ``250.`` code). Quoted commas in the
    description are handled by the CSV reader. With ``normalize`` (drug
    lists) entries are stripped and lower-cased, as drug names are compared.
    """
    raw = spark.read.csv(path, schema="entry string, description string", header=False, quote='"', escape='"')
    entry = F.col("entry")
    if normalize:
        entry = F.lower(F.regexp_replace(entry, r"(?U)^\s+|\s+$", ""))
    rows = raw.select(entry.alias("entry")).where(F.col("entry").isNotNull() & (F.col("entry") != ""))
    is_prefix = F.col("entry").endswith("*")
    return rows.select(
        F.lit(set_name).alias("set_name"),
        F.when(is_prefix, F.expr("substring(entry, 1, length(entry) - 1)")).otherwise(F.col("entry")).alias("code"),
        F.when(is_prefix, F.lit("prefix")).otherwise(F.lit("exact")).alias("match_type"),
    ).distinct()

"""Events made fit for release: no patient ids, no true dates, no rare names.

The key table names the released key and the date shift of every patient. Keys
and shifts are random, so they tell nothing about a patient without that table,
which stays with its owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_SCHEMA = "patient_id string, patient_key string, shift_days int"
MOST_DAYS = 365
#: Fewest patients who must share a name for it to be released.
LEAST_PATIENTS = 11
OTHER_NAME = "other"


def with_new_patients(keys: DataFrame, patients: DataFrame) -> DataFrame:
    """The key table with a random key and shift for every patient who has none yet.

    The result differs each time it is worked out, so it must be written and
    read again before use.
    """
    new = patients.where("patient_id is not null").select("patient_id").distinct().join(keys, "patient_id", "left_anti")
    days = 1 + F.floor(F.rand() * MOST_DAYS).cast("int")
    drawn = new.select("patient_id", F.expr("uuid()").alias("patient_key"), F.when(F.rand() < 0.5, -days).otherwise(days).alias("shift_days"))
    return keys.unionByName(drawn)


def doubtful_names(events: DataFrame, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """The names (``domain``, ``name``) that may belong to fewer than ``least_patients`` patients.

    Patients are dealt into 64 classes by a hash. A name found in enough classes
    has enough patients for sure, so only the others need their patients counted.
    """
    mark = F.expr("shiftleft(1L, cast(xxhash64(patient_id) & 63 as int))")
    seen = events.where("patient_id is not null and name is not null").groupBy("domain", "name").agg(F.bit_or(mark).alias("classes"))
    return seen.where(F.bit_count("classes") < least_patients).select("domain", "name")


def rare_names(events: DataFrame, doubtful: DataFrame, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """The ``doubtful`` names that fewer than ``least_patients`` patients have, with ``rare`` true."""
    known = events.where("patient_id is not null").select("domain", "name", "patient_id").join(doubtful, ["domain", "name"], "left_semi")
    patients = known.distinct().groupBy("domain", "name").agg(F.count(F.lit(1)).alias("patients"))
    return patients.where(F.col("patients") < least_patients).select("domain", "name", F.lit(True).alias("rare"))


def deidentified_events(events: DataFrame, keys: DataFrame, least_patients: int = LEAST_PATIENTS, rare: DataFrame | None = None) -> DataFrame:
    """The events of a long event table under the keys and shifted dates of ``keys``.

    All events of a patient move by the same whole days, which keeps the time
    between them and the time of day. A name that fewer than ``least_patients``
    patients have in its domain becomes ``other`` and loses its value. Repeats
    are kept; events without a patient are left out.

    ``rare`` may give the written :func:`rare_names`, whose known size lets Spark
    join them without a shuffle of the events. The rows come in the order of the
    released keys, which says nothing about the patients' ids and packs well.
    """
    if rare is None:
        rare = rare_names(events, doubtful_names(events, least_patients), least_patients)
    named = events.where("patient_id is not null").join(rare, ["domain", "name"], "left").select(
        "domain", "patient_id", "ts",
        F.when(F.col("rare"), OTHER_NAME).otherwise(F.col("name")).alias("name"), F.when(F.col("rare").isNull(), F.col("value")).alias("value"),
    )
    moved = F.timestamp_micros(F.unix_micros("ts") + F.col("shift_days").cast("long") * F.lit(24 * 3600 * 1_000_000))
    return named.join(keys, "patient_id").select("domain", "patient_key", moved.alias("ts"), "name", "value").sortWithinPartitions("patient_key")

"""Per-patient features, the feature vocabulary and sparse vectors.

Features form a long table ``(patient_id, feature, value)``: diagnosis and
medication counts, and lab means. Vectors are built from it with a feature
index numbered in code-point order.

The vocabulary is bounded by the code systems and allow-lists, not by the
number of patients. It is numbered range by range, in parallel, and joined back
to the patient rows, where adaptive execution broadcasts it by measured size.
Patient rows never leave their hash partitions more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_engine.functions import utc_date
from cohort_engine.storage import ensure_checkpoint_dir

FEATURE_COLUMNS = ["patient_id", "feature", "value"]
LIST_NAMES = {"diagnosis": "diagnosis", "medication": "medication", "lab": "lab"}
# A line of an allow-list holds one entry per line ending (CR, LF or CRLF).
LINE_BREAK = "\r\n|\r|\n"


def _counts(events: DataFrame, name_col: str) -> DataFrame:
    return (
        events.where(F.col("patient_id").isNotNull() & F.col(name_col).isNotNull())
        .groupBy("patient_id", name_col)
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select("patient_id", F.col(name_col).alias("feature"), "value")
    )


def diagnosis_features(diagnoses: DataFrame) -> DataFrame:
    """Events per patient and code, as doubles; codes as written."""
    return _counts(diagnoses, "code")


def medication_features(medications: DataFrame) -> DataFrame:
    """Events per patient and normalized medicine, as doubles."""
    return _counts(medications, "medicine")


def lab_features(labs: DataFrame) -> DataFrame:
    """Mean non-NaN value per patient and normalized test name."""
    return (
        labs.where(
            F.col("patient_id").isNotNull() & F.col("result_name").isNotNull() & ~F.isnan("value")
        )
        .groupBy("patient_id", "result_name")
        .agg(F.avg("value").alias("value"))
        .select("patient_id", F.col("result_name").alias("feature"), "value")
    )


def feature_tuples(dx_features: DataFrame, lab_feats: DataFrame, med_features: DataFrame) -> DataFrame:
    """The three feature tables together, rows kept as they are."""
    return (
        dx_features.select(*FEATURE_COLUMNS)
        .unionByName(lab_feats.select(*FEATURE_COLUMNS))
        .unionByName(med_features.select(*FEATURE_COLUMNS))
    )


def allow_lists(feature_lists: DataFrame) -> DataFrame:
    """Allow-list entries ``(list_name, entry)``: lines split at line endings,
    lower-cased, otherwise kept as written; distinct per list."""
    entries = feature_lists.select(
        "list_name", F.explode(F.split(F.regexp_replace("line", r"\r\z", ""), LINE_BREAK, -1)).alias("entry")
    )
    return entries.select("list_name", F.lower("entry").alias("entry")).distinct()


def keep_allow_listed(features: DataFrame, lists: DataFrame, list_name: str) -> DataFrame:
    """Feature rows whose feature equals an entry of one allow-list (exact text)."""
    entries = lists.where(F.col("list_name") == list_name).select(F.col("entry").alias("feature"))
    return features.join(entries, "feature", "left_semi").select(*FEATURE_COLUMNS)


def allow_listed_feature_tuples(
    dx_features: DataFrame, lab_feats: DataFrame, med_features: DataFrame, lists: DataFrame
) -> DataFrame:
    """Each domain's features kept only when named in that domain's allow-list."""
    return feature_tuples(
        keep_allow_listed(dx_features, lists, LIST_NAMES["diagnosis"]),
        keep_allow_listed(lab_feats, lists, LIST_NAMES["lab"]),
        keep_allow_listed(med_features, lists, LIST_NAMES["medication"]),
    )


def feature_vocabulary(tuples: DataFrame) -> DataFrame:
    """Distinct features with the vocabulary size and the patients having each."""
    ensure_checkpoint_dir(tuples.sparkSession)
    per_feature = tuples.groupBy("feature").agg(F.count_distinct("patient_id").alias("patients")).checkpoint()
    return per_feature.select(
        "feature", F.lit(per_feature.count()).cast("bigint").alias("n_features"), F.col("patients").cast("bigint")
    )


def feature_index(tuples: DataFrame) -> DataFrame:
    """Features numbered 0.. without gaps in code-point order, with the width ``size``.

    The names are sorted in ranges, each range numbers its own, and the sizes of
    the ranges before it are added, so no task handles the whole vocabulary. The
    index is checkpointed, which fixes the ranges and cuts its lineage.
    """
    spark = tuples.sparkSession
    ensure_checkpoint_dir(spark)
    names = tuples.select("feature").distinct().repartitionByRange("feature").sortWithinPartitions("feature")
    # The upper bits of this id are the range, the lower 33 the place in it.
    placed = names.select("feature", F.monotonically_increasing_id().alias("at")).checkpoint()
    ranges = placed.groupBy(F.shiftright("at", 33).alias("part")).count().orderBy("part").collect()
    before, total = [], 0
    for row in ranges:
        before.append((row["part"], total))
        total += row["count"]
    offsets = spark.createDataFrame(before, "part long, before long")
    place = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("part", F.shiftright("at", 33)).join(offsets, "part").select(
        "feature", place.cast("int").alias("idx"), F.lit(total).cast("int").alias("size")
    )


def indexed_feature_tuples(tuples: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Every feature tuple with its vector position."""
    index = feature_index(tuples) if index is None else index
    return tuples.join(index.select("feature", "idx"), "feature", "inner").select(
        "patient_id", "feature", "idx", "value"
    )


def sparse_vectors(tuples: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One sparse vector per patient with features: ``size``, ascending
    ``indices`` and matching ``values``. Two rows of one patient with the same
    feature fail the job."""
    index = feature_index(tuples) if index is None else index
    cells = tuples.join(index, "feature", "inner")
    grouped = cells.groupBy("patient_id").agg(
        F.first("size").alias("size"),
        F.sort_array(F.collect_list(F.struct("idx", "value"))).alias("cells"),
    )
    indices = F.transform("cells", lambda c: c["idx"])
    checked = F.when(
        F.size(F.array_distinct(indices)) != F.size(indices),
        F.raise_error(F.concat(F.lit("duplicate feature for patient "), F.col("patient_id"))),
    )
    return grouped.select(
        "patient_id",
        F.col("size").cast("int").alias("size"),
        F.coalesce(checked.cast("array<int>"), indices).alias("indices"),
        F.transform("cells", lambda c: c["value"]).alias("values"),
    )


def dense_vectors(sparse: DataFrame) -> DataFrame:
    """Each sparse vector as a full array, 0.0 where the patient has no feature.

    The indices are ascending, so the array is built in one pass: before each
    stored value come as many zeros as the gap since the previous index, and
    zeros fill the tail. Cost is linear in the width.
    """
    idx, vals = F.col("indices"), F.col("values")

    def segment(value, k):
        previous = F.when(k == 0, F.lit(-1)).otherwise(F.element_at(idx, k))
        gap = F.element_at(idx, k + 1) - previous - 1
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(value))

    body = F.flatten(F.transform(vals, segment))
    last = F.coalesce(F.element_at(idx, -1), F.lit(-1))
    tail = F.array_repeat(F.lit(0.0), F.col("size") - last - 1)
    return sparse.select("patient_id", F.concat(body, tail).alias("features"))


def labelled_vectors(sparse: DataFrame, labels: DataFrame) -> DataFrame:
    """Sparse vectors paired with phenotype labels; patients on one side only drop out."""
    return sparse.join(labels, "patient_id", "inner").select(
        "patient_id", F.col("label").cast("int"), "size", "indices", "values"
    )


def feature_drift(diagnoses: DataFrame, medications: DataFrame, labs: DataFrame) -> DataFrame:
    """Per domain, feature and UTC event year: events, distinct patients, and
    for labs the mean non-NaN value, to see features appear or fade over time.

    Events without a time or a patient, and NaN lab values, are left out. One
    union and one aggregation; the distinct patient count is planned as a
    two-step aggregation, so a hot feature is combined on the map side.
    """
    dx = diagnoses.select(F.lit("diagnosis").alias("domain"), F.col("code").alias("feature"), "patient_id", "ts",
                          F.lit(None).cast("double").alias("value"))
    med = medications.select(F.lit("medication").alias("domain"), F.col("medicine").alias("feature"), "patient_id", "ts",
                             F.lit(None).cast("double").alias("value"))
    lab = labs.where(~F.isnan("value")).select(F.lit("lab").alias("domain"), F.col("result_name").alias("feature"),
                                               "patient_id", "ts", "value")
    rows = dx.unionByName(med).unionByName(lab).where(
        F.col("feature").isNotNull() & F.col("patient_id").isNotNull() & F.col("ts").isNotNull()
    )
    return rows.groupBy("domain", "feature", F.year(utc_date("ts")).alias("year")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("patient_id").alias("patients"),
        F.avg("value").alias("mean_value"),
    ).select("domain", "feature", F.col("year").cast("int"), F.col("events").cast("bigint"),
             F.col("patients").cast("bigint"), "mean_value")

"""Tell future cases from controls by their records before diagnosis.

A logistic regression over sparse patient vectors. Its feature list, the scaling
of lab values and its weights come from the training patients alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohort_engine.operators.features import feature_index, sparse_vectors
from cohort_engine.operators.phenotype import CASE
from cohort_engine.storage import write_and_read, write_table

#: Strength of the ridge penalty and the most steps of a fit.
PENALTY, MAX_STEPS = 0.02, 100
#: Scaled lab values are cut off this many standard deviations from the mean.
LAB_SPREADS = 4.0


def prediction_cells(baseline: DataFrame) -> DataFrame:
    """Baseline features as numbers for the model: ``(patient_id, held_out, feature, value)``.

    Counts enter by their logarithm. A lab test gives two features: that it was
    done, and its mean value scaled over the training patients who had it, so
    that a missing test counts like an average one.
    """
    rows = baseline.select("patient_id", "held_out", "domain", "feature", "value")
    named = lambda kind: F.concat(F.lit(kind), F.col("feature")).alias("feature")
    counts = rows.where("domain != 'lab'").select("patient_id", "held_out", F.concat_ws(":", "domain", "feature").alias("feature"), F.log1p("value").alias("value"))
    tests = rows.where("domain = 'lab'")
    done = tests.select("patient_id", "held_out", named("lab:"), F.lit(1.0).alias("value"))
    scale = tests.where("not held_out").groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"))
    scaled = F.coalesce(F.try_divide(F.col("value") - F.col("mean"), F.col("spread")), F.lit(0.0))
    values = tests.join(scale, "feature").select(
        "patient_id", "held_out", named("lab value:"), F.greatest(F.lit(-LAB_SPREADS), F.least(F.lit(LAB_SPREADS), scaled)).alias("value")
    )
    return counts.unionByName(done).unionByName(values)


def model_vectors(baseline: DataFrame, location: str) -> DataFrame:
    """One ML vector per patient of ``baseline``: ``(patient_id, label, held_out, features)``.

    The vectors and the feature list are written under ``location``. Features that
    no training patient has are ignored, which can leave a vector of zeros.
    """
    spark = baseline.sparkSession
    cells = write_and_read(spark, prediction_cells(baseline), f"{location}/cells")
    index = write_and_read(spark, feature_index(cells.where("not held_out")), f"{location}/features")
    width = index.count()
    patients = baseline.select("patient_id", "label", "held_out").distinct()
    vectors = patients.join(sparse_vectors(cells.drop("held_out"), index), "patient_id", "left")
    # The layout in which ML vectors are stored, so the written rows are read back as such.
    stored = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).alias("size"),
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )
    write_table(vectors.select("patient_id", "label", "held_out", stored.alias("features")), f"{location}/vectors")
    schema = StructType([*patients.schema.fields, StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(f"{location}/vectors")


def predict_cases(baseline: DataFrame, location: str) -> tuple[DataFrame, float | None]:
    """Learn from the patients that are not ``held_out`` and score the others.

    ``baseline`` has :func:`~cohort_engine.operators.matched_pairs.baseline_features`
    rows with a boolean ``held_out`` per patient. Returns ``(patient_id, label,
    probability)`` per held-out patient, and the area under the ROC curve over
    them. The model is saved to ``location``/model. Without both labels among the
    training patients nothing can be learned, and all probabilities are null; the
    area is None as well if the held-out patients lack one of the labels.
    """
    vectors = model_vectors(baseline, location).withColumn("target", (F.col("label") == CASE).cast("double"))
    labels = {(r.held_out, r.label) for r in vectors.select("held_out", "label").distinct().collect()}
    tested = vectors.where("held_out")
    if len([1 for held_out, _ in labels if not held_out]) < 2:
        return tested.select("patient_id", "label", F.lit(None).cast("double").alias("probability")), None
    fit = LogisticRegression(labelCol="target", regParam=PENALTY, maxIter=MAX_STEPS)
    fit.fit(vectors.where("not held_out")).write().overwrite().save(f"{location}/model")
    scored = LogisticRegressionModel.load(f"{location}/model").transform(tested)
    area = None
    if len([1 for held_out, _ in labels if held_out]) == 2:
        area = BinaryClassificationEvaluator(labelCol="target", numBins=0).evaluate(scored)
    return scored.select("patient_id", "label", vector_to_array("probability")[1].alias("probability")), area

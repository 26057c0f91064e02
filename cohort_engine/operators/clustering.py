"""Scaling, principal components and clustering with Spark ML.

The projected rows are persisted around the iterative k-means and
Gaussian-mixture fits and released afterwards. Two projection paths share one
model of the result:

* dense, narrow inputs (embeddings) use Spark ML's scaler and PCA, whose d x d
  covariance reaches the driver;
* sparse, wide inputs (patient features) never become dense: subspace
  iteration finds their components from products of the covariance with a
  narrow matrix, each one pass over the rows, and the projection of every
  patient comes from a join of the long feature table with per-feature
  loadings followed by one aggregation per patient.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

SEED = 6250
CLUSTERS = 3
KMEANS_MAX_ITER = 20
GMM_MAX_ITER = 100
GMM_TOL = 1e-3
COMPONENTS = 10
# The search for components of sparse rows: vectors beyond those wanted, the
# relative residual that ends it, and its most products.
OVERSAMPLING = 10
EIGEN_TOL = 1e-3
EIGEN_MAX_ITER = 30

COMPONENTS_SCHEMA = StructType(
    [
        StructField("component", IntegerType(), False),
        StructField("variance", DoubleType(), False),
        StructField("share", DoubleType(), False),
        StructField("loadings", ArrayType(DoubleType(), False), False),
    ]
)


def complete_arrays(df: DataFrame, array_col: str, dim: int) -> DataFrame:
    """Rows whose array is non-null, exactly ``dim`` long, with no null or NaN element."""
    arr = F.col(array_col)
    ok = arr.isNotNull() & (F.size(arr) == dim) & F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x))
    return df.where(ok).withColumn(array_col, arr.cast("array<double>"))


def _vectors(df: DataFrame, array_col: str) -> DataFrame:
    return df.withColumn("_x", array_to_vector(F.col(array_col)))


def _scaler() -> StandardScaler:
    return StandardScaler(inputCol="_x", outputCol="_z", withMean=True, withStd=True)


def standardize(df: DataFrame, id_col: str, array_col: str, out_col: str = "scaled") -> DataFrame:
    """Centre and scale each dimension by its mean and sample standard deviation;
    constant dimensions (and a single row) give 0.0."""
    vec = _vectors(df, array_col)
    model = _scaler().fit(vec)
    return model.transform(vec).select(id_col, vector_to_array("_z").alias(out_col))


def _dimension(df: DataFrame, array_col: str) -> int:
    first = df.select(F.size(array_col).alias("d")).where(F.col("d").isNotNull()).limit(1).collect()
    if not first:
        raise ValueError("no rows to fit")
    return int(first[0]["d"])


@dataclass
class Projection:
    """A fitted scaler + PCA and the variance figures of its components."""

    model: PipelineModel
    k: int
    variance: list[float]
    share: list[float]
    loadings: list[list[float]]

    def transform(self, df: DataFrame, array_col: str) -> DataFrame:
        return self.model.transform(_vectors(df, array_col))


def fit_projection(df: DataFrame, array_col: str, components: int = COMPONENTS) -> Projection:
    """Fit standardization and the top ``min(components, d)`` principal components."""
    vec = _vectors(df, array_col)
    d = _dimension(df, array_col)
    k = min(components, d)
    model = Pipeline(stages=[_scaler(), PCA(k=k, inputCol="_z", outputCol="_p")]).fit(vec)
    pca = model.stages[-1]
    # The trace of the covariance of the scaled rows: shares are fractions of it.
    variances = (
        model.stages[0].transform(vec).select(Summarizer.variance(F.col("_z")).alias("v")).first()["v"]
    )
    trace = float(sum(variances.toArray()))
    share = [float(s) for s in pca.explainedVariance.toArray()]
    pc = pca.pc.toArray()
    loadings = [[float(x) for x in pc[:, j]] for j in range(k)]
    return Projection(model, k, [s * trace for s in share], share, loadings)


def components_table(spark: SparkSession, projection: Projection) -> DataFrame:
    """One row per component: its variance, share of the trace and unit loadings."""
    rows = [
        (j, projection.variance[j], projection.share[j], projection.loadings[j]) for j in range(projection.k)
    ]
    return spark.createDataFrame(rows, COMPONENTS_SCHEMA)


def project(projection: Projection, df: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """Each row's coordinates on the fitted components, as ``projection``."""
    return projection.transform(df, array_col).select(id_col, vector_to_array("_p").alias("projection"))


def _fit_points(projected: DataFrame, id_col: str) -> DataFrame:
    """The projected rows, sorted by id within the partitions they come in,
    persisted for the fits. A written table is split by Spark's file settings."""
    return (
        projected.select(id_col, array_to_vector("projection").alias("_p"))
        .sortWithinPartitions(id_col)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def kmeans_model(points: DataFrame, features_col: str = "_p", k: int = CLUSTERS, seed: int = SEED):
    return KMeans(
        k=k, maxIter=KMEANS_MAX_ITER, seed=seed, initMode="k-means||",
        distanceMeasure="euclidean", featuresCol=features_col, predictionCol="cluster",
    ).fit(points)


def gmm_model(points: DataFrame, features_col: str = "_p", k: int = CLUSTERS, seed: int = SEED):
    return GaussianMixture(
        k=k, maxIter=GMM_MAX_ITER, tol=GMM_TOL, seed=seed, featuresCol=features_col,
        predictionCol="cluster", probabilityCol="_prob",
    ).fit(points)


def assign(projected: DataFrame, id_col: str, algorithms: tuple[str, ...] = ("kmeans", "gmm")) -> dict[str, DataFrame]:
    """Fit the named clusterings on ``(id, projection)`` rows and assign every row.

    ``kmeans`` gives ``(id, cluster)``; ``gmm`` gives ``(id, cluster, probability)``
    with the posterior of the chosen component. The fits are iterative, one
    small job per iteration, so they run concurrently on one persisted input
    (Spark schedules jobs from several threads); each fit depends only on its
    input and seed, so running them together changes no result.
    """
    fitters = {"kmeans": kmeans_model, "gmm": gmm_model}
    points = _fit_points(projected, id_col)
    try:
        with ThreadPoolExecutor(max_workers=len(algorithms)) as pool:
            futures = {name: pool.submit(fitters[name], points) for name in algorithms}
            models = {name: f.result() for name, f in futures.items()}
    finally:
        points.unpersist()
    vectors = projected.select(id_col, array_to_vector("projection").alias("_p"))
    out: dict[str, DataFrame] = {}
    if "kmeans" in models:
        out["kmeans"] = models["kmeans"].transform(vectors).select(id_col, F.col("cluster").cast("int"))
    if "gmm" in models:
        out["gmm"] = models["gmm"].transform(vectors).select(
            id_col, F.col("cluster").cast("int"), F.array_max(vector_to_array("_prob")).alias("probability")
        )
    return out


def _oriented(vectors: np.ndarray) -> np.ndarray:
    """Fix each eigenvector's sign: its largest-magnitude entry is positive."""
    pivots = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[pivots, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


@dataclass
class SparseProjection:
    """Scaler and principal components fitted on sparse rows of width ``d``."""

    mean: np.ndarray
    sd: np.ndarray
    components: np.ndarray  # d x k, unit columns
    variance: list[float]
    share: list[float]

    @property
    def k(self) -> int:
        return self.components.shape[1]

    def loadings(self) -> np.ndarray:
        """Per-feature weights a_j = W_j / sd_j (0 for constant features)."""
        scale = np.where(self.sd > 0, 1.0 / np.where(self.sd > 0, self.sd, 1.0), 0.0)
        return self.components * scale[:, None]

    def offset(self) -> np.ndarray:
        """sum_j mean_j * a_j, the projection of the all-zero row with sign flipped."""
        return self.mean @ self.loadings()


def _feature_moments(rows: DataFrame, n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample standard deviation of every feature over all ``n`` rows, absent values being 0.

    The spread of the stored values is combined with that of the zeros, which
    gives exactly 0 for a constant feature.
    """
    cells = rows.select(F.explode(F.arrays_zip("indices", "values")).alias("c")).select("c.indices", "c.values")
    stats = (
        cells.groupBy("indices")
        .agg(F.count("values").alias("n"), F.avg("values").alias("mean"), F.var_pop("values").alias("var"))
        .toPandas()
    )
    stored, average = stats["n"].to_numpy(float), stats["mean"].to_numpy(float)
    squares = stats["var"].to_numpy(float) * stored + average**2 * stored * (n - stored) / n
    mean, sd = np.zeros(width), np.zeros(width)
    mean[stats["indices"]] = average * stored / n
    sd[stats["indices"]] = np.sqrt(squares / max(n - 1, 1))
    return mean, sd


def _covariance_product(
    rows: DataFrame, n: int, mean: np.ndarray, scale: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """The function that multiplies the covariance of the standardized rows by a narrow matrix.

    Every task projects its sparse rows onto the matrix and adds them up per
    feature, so neither a dense row nor the covariance itself exists anywhere.
    """

    def product(block: np.ndarray) -> np.ndarray:
        weights = scale[:, None] * block
        offset = mean @ weights
        names = [f"w{j}" for j in range(block.shape[1])]

        def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(weights)
            for batch in batches:
                lists = batch.column("indices")
                idx, values = lists.flatten().to_numpy(), batch.column("values").flatten().to_numpy()
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                for j in range(len(names)):
                    y = np.bincount(row, values * weights[idx, j], len(lists)) - offset[j]
                    total[:, j] += np.bincount(idx, values * y[row], len(total))
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), *(pa.array(total[used, j]) for j in range(len(names)))], ["idx", *names]
            )

        schema = "idx int, " + ", ".join(f"{name} double" for name in names)
        partial = rows.select("indices", "values").mapInArrow(partial_sums, schema)
        sums = partial.groupBy("idx").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
        out = np.zeros_like(block)
        out[sums["idx"].to_numpy()] = np.column_stack([sums[name].to_numpy() for name in names])
        return out * scale[:, None] / max(n - 1, 1)

    return product


def top_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their vectors of a symmetric matrix known by its products alone.

    Subspace iteration: the basis grows by the residuals of its best vectors
    and starts anew from these when it is four blocks wide. It ends when all
    residuals are below ``EIGEN_TOL`` of the largest eigenvalue, or after
    ``EIGEN_MAX_ITER`` products.
    """
    block = min(width, k + OVERSAMPLING)
    basis = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, block)))[0]
    image = product(basis)
    for step in range(EIGEN_MAX_ITER):
        values, rotation = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, rotation = values[::-1][:block], rotation[:, ::-1][:, :block]
        best, best_image = basis @ rotation, image @ rotation
        residual = best_image - best * values
        small = np.linalg.norm(residual[:, :k], axis=0).max() <= EIGEN_TOL * abs(values[0])
        if small or basis.shape[1] == width or step == EIGEN_MAX_ITER - 1:
            break
        if basis.shape[1] >= 4 * block:
            basis, image = best, best_image
        added = residual[:, : width - basis.shape[1]]
        for _ in range(2):  # the second pass removes what rounding left of the basis
            added = np.linalg.qr(added - basis @ (basis.T @ added))[0]
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    return values[:k], best[:, :k]


def fit_sparse_projection(sparse: DataFrame, components: int = COMPONENTS) -> SparseProjection:
    """Standardize (sample sd, constant features to 0) and find the top
    ``min(components, d)`` principal components of sparse rows of any width
    ``d``. The driver holds a few d x (components + 10) matrices."""
    rows = sparse.select("size", "indices", "values").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shape = rows.agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("width")).first()
        if shape["n"] == 0:
            raise ValueError("no rows to fit")
        mean, sd = _feature_moments(rows, shape["n"], shape["width"])
        scale = np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)
        product = _covariance_product(rows, shape["n"], mean, scale)
        values, vectors = top_eigenpairs(product, shape["width"], min(components, shape["width"]))
    finally:
        rows.unpersist()
    top = np.clip(values, 0.0, None)
    trace = float((sd > 0).sum())
    share = [float(x / trace) if trace > 0 else 0.0 for x in top]
    return SparseProjection(mean, sd, _oriented(vectors), [float(x) for x in top], share)


def project_sparse(
    spark: SparkSession, projection: SparseProjection, indexed: DataFrame, id_col: str = "patient_id"
) -> DataFrame:
    """``(id, projection)`` for each id of the long table ``(id, idx, value)``.

    projection = sum over the row's features of value * a_idx, minus the
    offset: the scaled row times the components, computed sparsely. Adaptive
    execution chooses the join with the loadings, d rows of k numbers.
    """
    a = projection.loadings()
    rows = [(int(j), [float(x) for x in a[j]]) for j in range(a.shape[0])]
    loadings = spark.createDataFrame(rows, "idx int, a array<double>")
    joined = indexed.join(loadings, "idx", "inner")
    sums = joined.groupBy(id_col).agg(
        *[F.sum(F.col("value") * F.col("a")[j]).alias(f"s{j}") for j in range(projection.k)]
    )
    offset = projection.offset()
    coords = [(F.col(f"s{j}") - F.lit(float(offset[j]))) for j in range(projection.k)]
    return sums.select(id_col, F.array(*coords).alias("projection"))

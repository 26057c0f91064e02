"""Scaling, principal components and clustering against NumPy."""

import numpy as np
import pytest

from cohort_engine.operators import clustering, features, metrics


@pytest.fixture(scope="module")
def planted(spark):
    """Three well-separated made-up groups in 6 dimensions, one constant."""
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0, 0, 0, 0], [12, 12, 0, 0, 0], [0, 0, 12, 12, 12]], dtype=float)
    rows, x = [], []
    for g, c in enumerate(centres):
        for i in range(60):
            v = [float(t) for t in c + rng.normal(size=5)] + [3.0]
            rows.append((g * 1000 + i, v, g))
            x.append(v)
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), np.array(x)


def test_standardize_matches_numpy(planted):
    df, x = planted
    got = np.array([r.scaled for r in clustering.standardize(df, "vec_id", "embedding").orderBy("vec_id").collect()])
    sd = x.std(axis=0, ddof=1)
    want = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(got, want, atol=1e-9)


def test_complete_arrays_drop_bad_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, None), (4, [1.0, float("nan")]), (5, [None, 1.0])],
                               "vec_id bigint, embedding array<double>")
    assert [r.vec_id for r in clustering.complete_arrays(df, "embedding", 2).collect()] == [1]


def test_pca_components_laws(spark, planted):
    df, x = planted
    proj = clustering.fit_projection(df, "embedding", components=4)
    comps = clustering.components_table(spark, proj).orderBy("component").collect()
    w = np.array([r.loadings for r in comps]).T
    assert np.allclose(w.T @ w, np.eye(4), atol=1e-8)
    variance = [r.variance for r in comps]
    assert variance == sorted(variance, reverse=True)
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1][:4]
    assert np.allclose(variance, eig, rtol=1e-6)
    assert sum(r.share for r in comps) <= 1 + 1e-9
    p = np.array([r.projection for r in clustering.project(proj, df, "vec_id", "embedding").orderBy("vec_id").collect()])
    assert np.allclose(p.mean(axis=0), 0, atol=1e-8)
    assert np.allclose(p.var(axis=0, ddof=1), eig, rtol=1e-6)


def test_sparse_projection_matches_dense(spark):
    """The sparse path equals scaling and projecting the dense matrix."""
    rng = np.random.default_rng(11)
    n, d = 80, 7
    x = np.where(rng.random((n, d)) < 0.4, rng.integers(1, 5, (n, d)).astype(float), 0.0)
    x[:, 3] = 0.0
    x[0, 3] = 0.0
    x[:, 5] = 2.0
    rows = [(f"p{i:03d}", f"f{j}", float(x[i, j])) for i in range(n) for j in range(d) if x[i, j] != 0]
    x = x[[any(x[i] != 0) for i in range(n)]]
    tuples = spark.createDataFrame(rows, "patient_id string, feature string, value double")
    index = features.feature_index(tuples)
    sparse = features.sparse_vectors(tuples, index)
    proj = clustering.fit_sparse_projection(sparse, components=3)
    got = clustering.project_sparse(spark, proj, features.indexed_feature_tuples(tuples, index))
    got = np.array([r.projection for r in got.orderBy("patient_id").collect()])
    used = [j for j in range(d) if (x[:, j] != 0).any()]
    xu = x[:, used]
    sd = xu.std(axis=0, ddof=1)
    z = np.where(sd > 0, (xu - xu.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(values)[::-1][:3]
    want = z @ vectors[:, order]
    assert np.allclose(proj.variance, values[order], rtol=1e-6)
    for k in range(3):
        sign = np.sign(got[:, k] @ want[:, k])
        assert np.allclose(got[:, k], sign * want[:, k], atol=1e-8)


def test_planted_clusters_are_found(spark, planted):
    df, _ = planted
    proj = clustering.fit_projection(df, "embedding", components=3)
    fitted = clustering.assign(clustering.project(proj, df, "vec_id", "embedding"), "vec_id")
    labels = df.select("vec_id", "label")
    for name in ("kmeans", "gmm"):
        scored = fitted[name].join(labels, "vec_id")
        assert scored.select("cluster").distinct().count() <= 3
        assert metrics.purity(scored).first().purity == pytest.approx(1.0)
    probs = [r.probability for r in fitted["gmm"].collect()]
    assert min(probs) >= 1 / 3 - 1e-9 and max(probs) <= 1 + 1e-9


def test_components_of_wide_sparse_rows(spark):
    """Twelve thousand features, of which two planted groups vary together."""
    rng = np.random.default_rng(3)
    n, d = 150, 12_000
    x = np.zeros((n, d))
    x[np.arange(d) % n, np.arange(d)] = 1.0
    x[:50, :400] += 2.0
    x[50:90, 400:700] += rng.integers(1, 4, (40, 1))
    rows = [(i, d, np.flatnonzero(r).tolist(), r[np.flatnonzero(r)].tolist()) for i, r in enumerate(x)]
    sparse = spark.createDataFrame(rows, "patient_id int, size int, indices array<int>, values array<double>")
    got = clustering.fit_sparse_projection(sparse, components=2)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    _, s, vt = np.linalg.svd(z, full_matrices=False)
    assert np.allclose(got.variance, s[:2] ** 2 / (n - 1), rtol=1e-5)
    assert np.allclose(np.abs(np.sum(got.components * vt[:2].T, axis=0)), 1.0, atol=1e-4)


def test_one_row_has_no_components(spark):
    sparse = spark.createDataFrame([("a", 2, [0, 1], [1.0, 4.0])], "patient_id string, size int, indices array<int>, values array<double>")
    got = clustering.fit_sparse_projection(sparse)
    assert got.variance == [0.0, 0.0] and not got.loadings().any()

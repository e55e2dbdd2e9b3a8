"""k-means segments and the elbow curve, checked by their defining properties."""

from __future__ import annotations

import glob

import numpy as np
import pytest

from shelfwise.operators import segments as S
from shelfwise.plans import segments as PS
from shelfwise.plans.recommend import user_segmentation_job
from shelfwise.session import output_root
from shelfwise.tables import ShopTables

COLS = S.FEATURES


def _scaled_and_labels(spark, sf_dir, k):
    t = ShopTables(spark, sf_dir)
    features = PS.features_of(t)
    labelled = S.segment_users(features, k=k, seed=42).toPandas().sort_values("user_id")
    scaled = S.standardize(features).toPandas().set_index("user_id").loc[labelled["user_id"]]
    return scaled[COLS].to_numpy(), labelled["cluster"].to_numpy(), labelled["user_id"].to_numpy()


def test_segments_are_a_kmeans_fixed_point(spark, sf_dir):
    x, labels, users = _scaled_and_labels(spark, sf_dir, 10)
    assert sorted(set(labels)) == list(range(10))
    means = np.stack([x[labels == c].mean(axis=0) for c in range(10)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    sizes = [(-(labels == c).sum(), users[labels == c].min()) for c in range(10)]
    assert sizes == sorted(sizes)


def test_standardized_columns(spark, sf_dir):
    z = PS.standardize_features(spark, sf_dir).toPandas()
    for c in COLS:
        col = z[c].to_numpy()
        assert abs(col.mean()) < 1e-9
        assert abs(col.std() - 1.0) < 1e-9 or np.all(col == 0.0)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "user_id long, a double, b double")
    out = {r.user_id: (r.a, r.b) for r in S.standardize(df, ["a", "b"]).collect()}
    assert out == {1: (-1.0, 0.0), 2: (1.0, 0.0)}


def test_four_points_on_a_line(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 2.0), (3, 10.0), (4, 12.0)], "user_id long, v double")
    params = S.scaling_params(df, ["v"])
    assert params["v"][1] == pytest.approx(5.0990195, rel=1e-7)
    centers = S.kmeans_centers(df, 2, 42, ["v"])
    assert sorted(c[0] for c in centers) == [1.0, 11.0]
    assert S.inertia(df, centers, ["v"]) == pytest.approx(4.0)


def test_elbow_curve(spark, sf_dir):
    curve = PS.elbow_curve(spark, sf_dir).orderBy("k").collect()
    assert [r.k for r in curve] == list(range(1, 16))
    n = PS.user_features(spark, sf_dir).count()
    z = PS.standardize_features(spark, sf_dir).toPandas()
    non_constant = sum(1 for c in COLS if z[c].abs().sum() > 0)
    assert curve[0].inertia == pytest.approx(n * non_constant, rel=1e-9)
    assert all(r.inertia >= 0 for r in curve)


def test_segmentation_job_exports_what_it_returns(spark, small_dir):
    pattern = f"{output_root(spark)}/user_segmentation-*".removeprefix("file:")
    before = set(glob.glob(pattern))
    rows = user_segmentation_job(spark, small_dir).collect()
    (folder,) = set(glob.glob(pattern)) - before
    exported = spark.read.csv(f"{folder}/user_clusters_csv", header=True, schema="user_id bigint, cluster int").collect()
    assert rows and sorted(map(tuple, exported)) == sorted((r["user_id"], r["cluster"]) for r in rows)
    features = PS.features_of(ShopTables(spark, small_dir)).collect()
    assert sorted(tuple(r)[:-1] for r in rows) == sorted(map(tuple, features))
    x = np.array([tuple(r)[1:-1] for r in rows], dtype=float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    labels = np.array([r["cluster"] for r in rows])
    means = np.array([x[labels == c].mean(axis=0) for c in range(10)])
    distances = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    assert np.allclose(distances[np.arange(len(x)), labels], distances.min(axis=1))

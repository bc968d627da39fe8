"""Model numerics against NumPy, distribution helpers against known values, the split's
independence from partitioning and the network's gradient against finite differences."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaselens.models import distributions as dist
from leaselens.models import features, network


@pytest.fixture(scope="module")
def design(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3)) + np.array([1.0, 2.0, 0.0])
    y = x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=400)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, label double"), x, y


def test_distributions_known_values():
    assert dist.t_quantile(0.975, 10) == pytest.approx(2.228138852, abs=1e-6)
    assert dist.t_quantile(0.975, 1e6) == pytest.approx(1.959966, abs=1e-4)
    assert dist.t_two_sided_p(2.228138852, 10) == pytest.approx(0.05, abs=1e-7)
    assert dist.f_upper_tail(3.325834530, 5, 10) == pytest.approx(0.05, abs=1e-6)
    assert dist.regularized_beta(0.5, 2.0, 2.0) == pytest.approx(0.5)


def test_split_is_independent_of_partitioning(spark):
    rows = [(f"u{i}", i % 3 + 1, i) for i in range(300)]
    df = spark.createDataFrame(rows, "unique_id string, file_version int, line_no bigint").withColumn(
        "day_recorded", F.to_date(F.lit("2022-01-05")))
    a = {r["line_no"]: r["u"] for r in features.with_membership(df, 0.7, 100).collect()}
    b = {r["line_no"]: r["u"] for r in features.with_membership(df.repartition(7), 0.7, 100).collect()}
    assert a == b and all(0 <= u < 1 for u in a.values())
    share = sum(u < 0.7 for u in a.values()) / len(a)
    assert 0.55 < share < 0.85


def test_split_hash_matches_md5_rule(spark):
    import hashlib

    df = spark.createDataFrame([("abc", 2, 17)], "unique_id string, file_version int, line_no bigint").withColumn(
        "day_recorded", F.to_date(F.lit("2022-01-05")))
    u = features.with_membership(df, 0.7, 100).first()["u"]
    digest = hashlib.md5("100|abc|2022-01-05|2|17".encode()).hexdigest()
    assert u == int(digest[:16], 16) / 2 ** 64


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    shapes = network.layer_shapes(4, (5, 3))
    flat = network.init_params(shapes, 1) + rng.normal(scale=0.1, size=sum(int(np.prod(s)) for s in shapes))
    x, y = rng.normal(size=(6, 4)), rng.normal(size=6)

    def loss(p):
        pred, _ = network.forward(network.unflatten(p, shapes), x)
        return float(np.abs(pred - y).sum())

    grad = np.concatenate([g.ravel() for g in network.mae_gradient(network.unflatten(flat, shapes), x, y)])
    eps = 1e-6
    for i in rng.choice(flat.size, size=20, replace=False):
        step = np.zeros_like(flat)
        step[i] = eps
        numeric = (loss(flat + step) - loss(flat - step)) / (2 * eps)
        assert grad[i] == pytest.approx(numeric, abs=1e-4)
    assert math.isfinite(loss(flat))

"""Held-out accuracy of the rent network and the shape of its loss table."""

from __future__ import annotations

import math
import os

import numpy as np

from leaselens.models import network
from leaselens.plans import modelling

from conftest import sf_dir


def test_network_beats_median_and_learns(spark):
    net, scored, metrics = modelling.fit_rent_network(spark, sf_dir("sf0.01"))
    assert metrics["held_out_rows"] > 0
    assert metrics["held_out_mae"] < metrics["median_baseline_mae"]
    assert [e for e, _, _ in net.history] == list(range(1, 101))
    assert all(math.isfinite(a) and a >= 0 and math.isfinite(b) and b >= 0 for _, a, b in net.history)
    assert net.history[-1][2] < net.history[0][2]
    assert net.model_path and os.path.exists(net.model_path)
    assert scored.columns == ["unique_id", "actual", "prediction", "residual"]


def test_training_does_not_depend_on_partitioning(spark, scratch_dir):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3))
    y = np.abs(x[:, 0]) - x[:, 1]
    rows = spark.createDataFrame(
        [(list(map(float, a)), float(b), "val" if i % 5 == 0 else "train", i % 2) for i, (a, b) in enumerate(zip(x, y))],
        "x array<double>, y double, role string, batch int")
    cfg = network.NetworkConfig(hidden=(8, 8), epochs=5, batches_per_epoch=2, learning_rate=0.01)
    tables = [network.train_network(rows.repartition(parts), cfg, ["a", "b", "c"], np.zeros(3), np.ones(3), 0.0, 1.0,
                                    scratch_dir).history for parts in (1, 4, 16)]
    assert tables[0][-1][1] < tables[0][0][1]
    for table in tables[1:]:
        np.testing.assert_allclose(table, tables[0], rtol=1e-6)

"""A 64-64-1 ReLU rent network trained data-parallel on Spark.

MLlib has no neural regressor, so training is written as Spark jobs. The standardized rows stay
partitioned on the executors, kept once so that a lost executor reads them again. Every epoch
goes through a fixed number of mini-batches, to which a hash of its key assigns each row. One
mini-batch is one job: each task sums the gradient over its rows of the mini-batch, Spark adds
those sums (``Summarizer``) and the driver takes one Adam step. So the result doesn't depend on
how the rows are partitioned, and only model-sized vectors reach the driver.

An epoch's first job also measures the loss of the weights it was given: the loss after epoch e
is read in epoch e + 1, and one last pass closes the table. Loss is mean absolute error. The
label is standardized for training and the losses are reported in label units.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaselens.session import materialize


@dataclass
class NetworkConfig:
    hidden: tuple[int, ...] = (64, 64)
    epochs: int = 100
    learning_rate: float = 1e-3
    batches_per_epoch: int = 2
    validation_fraction: float = 0.2
    seed: int = 0
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7


def layer_shapes(n_in: int, hidden: tuple[int, ...]) -> list[tuple[int, ...]]:
    sizes = [n_in, *hidden, 1]
    shapes = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        shapes += [(a, b), (b,)]
    return shapes


def init_params(shapes, seed: int) -> np.ndarray:
    """Glorot-uniform weights, zero biases, flattened."""
    rng = np.random.default_rng(seed)
    parts = []
    for shape in shapes:
        if len(shape) == 2:
            limit = math.sqrt(6.0 / (shape[0] + shape[1]))
            parts.append(rng.uniform(-limit, limit, size=shape).ravel())
        else:
            parts.append(np.zeros(shape))
    return np.concatenate(parts)


def unflatten(flat: np.ndarray, shapes) -> list[np.ndarray]:
    out, at = [], 0
    for shape in shapes:
        size = int(np.prod(shape))
        out.append(flat[at:at + size].reshape(shape))
        at += size
    return out


def forward(params: list[np.ndarray], x: np.ndarray):
    acts = [x]
    h = x
    layers = len(params) // 2
    for i in range(layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        h = np.maximum(z, 0.0) if i < layers - 1 else z
        acts.append(h)
    return h[:, 0], acts


def mae_gradient(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradient of the sum of |prediction - y| over the rows."""
    pred, acts = forward(params, x)
    delta = np.sign(pred - y)[:, None]
    grads = [None] * len(params)
    layers = len(params) // 2
    for i in reversed(range(layers)):
        grads[2 * i] = acts[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = (delta @ params[2 * i].T) * (acts[i] > 0)
    return grads


def _partial_sums(params_bc, shapes, batch: int | None, with_loss: bool):
    """Per task: loss and number of the training and of the validation rows, number of the rows in
    mini-batch ``batch`` and the sum of their gradients. Holds one Arrow batch at a time."""
    def run(frames):
        flat = params_bc.value
        params = unflatten(flat, shapes)
        losses, n_batch, gradient = np.zeros(4), 0, np.zeros_like(flat)
        for pdf in frames:
            if not with_loss:
                pdf = pdf[pdf["batch"] == batch]
            if len(pdf) == 0:
                continue
            x, y = np.stack(pdf["x"].to_numpy()), pdf["y"].to_numpy(dtype=float)
            val = (pdf["role"] == "val").to_numpy()
            if with_loss:
                error = np.abs(forward(params, x)[0] - y)
                losses += [error[~val].sum(), (~val).sum(), error[val].sum(), val.sum()]
            chosen = ~val & (pdf["batch"] == batch).to_numpy()
            if chosen.any():
                n_batch += int(chosen.sum())
                gradient += np.concatenate([g.ravel() for g in mae_gradient(params, x[chosen], y[chosen])])
        yield pd.DataFrame({"v": [np.concatenate([losses, [n_batch], gradient]).tolist()]})

    return run


@dataclass
class TrainedNetwork:
    shapes: list
    params: np.ndarray
    feature_names: list[str]
    feature_mean: np.ndarray
    feature_std: np.ndarray
    label_mean: float
    label_std: float
    history: list[tuple[int, float, float]] = field(default_factory=list)
    model_path: str | None = None


def train_network(rows: DataFrame, cfg: NetworkConfig, feature_names: list[str], feature_mean: np.ndarray,
                  feature_std: np.ndarray, label_mean: float, label_std: float,
                  model_dir: str) -> TrainedNetwork:
    """Train on ``rows``: ``x`` standardized features array, ``y`` standardized label, ``role``
    'train' or 'val', ``batch`` the row's mini-batch from 0. The weights are saved in ``model_dir``."""
    spark = rows.sparkSession
    data = materialize(rows)
    shapes = layer_shapes(len(feature_names), cfg.hidden)
    flat = init_params(shapes, cfg.seed)

    def sums(batch: int | None, with_loss: bool) -> np.ndarray:
        bc = spark.sparkContext.broadcast(flat)
        parts = data.mapInPandas(_partial_sums(bc, shapes, batch, with_loss), "v array<double>")
        total = parts.select(Summarizer.sum(array_to_vector("v")).alias("s")).first()["s"].toArray()
        bc.destroy()
        return total

    def losses(epoch: int, total: np.ndarray) -> tuple[int, float, float]:
        train, n_train, val, n_val = total[:4]
        return epoch, train / max(n_train, 1) * label_std, val / max(n_val, 1) * label_std

    m, v, t = np.zeros_like(flat), np.zeros_like(flat), 0
    history = []
    for epoch in range(cfg.epochs):
        for batch in range(cfg.batches_per_epoch):
            total = sums(batch, with_loss=batch == 0)
            if batch == 0 and epoch > 0:
                history.append(losses(epoch, total))
            if total[4] == 0:
                continue
            gradient = total[5:] / total[4]
            t += 1
            m = cfg.beta1 * m + (1 - cfg.beta1) * gradient
            v = cfg.beta2 * v + (1 - cfg.beta2) * gradient * gradient
            m_hat, v_hat = m / (1 - cfg.beta1 ** t), v / (1 - cfg.beta2 ** t)
            flat = flat - cfg.learning_rate * m_hat / (np.sqrt(v_hat) + cfg.epsilon)
    history.append(losses(cfg.epochs, sums(None, with_loss=True)))
    data.unpersist()
    net = TrainedNetwork(shapes, flat, feature_names, feature_mean, feature_std, label_mean, label_std, history)
    net.model_path = save_weights(spark, net, model_dir)
    return net


def save_weights(spark: SparkSession, net: TrainedNetwork, model_dir: str) -> str:
    """Write the weights and the standardization as a small Parquet table in a new folder."""
    path = f"{model_dir.rstrip('/')}/rent-network-{uuid.uuid4().hex}"
    rows = [("layer", i, list(map(float, p.ravel())), list(p.shape))
            for i, p in enumerate(unflatten(net.params, net.shapes))]
    rows.append(("feature_mean", -1, list(map(float, net.feature_mean)), [len(net.feature_mean)]))
    rows.append(("feature_std", -1, list(map(float, net.feature_std)), [len(net.feature_std)]))
    rows.append(("label", -1, [float(net.label_mean), float(net.label_std)], [2]))
    spark.createDataFrame(rows, "kind string, idx int, values array<double>, shape array<int>") \
        .coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def predict(net: TrainedNetwork, rows: DataFrame) -> DataFrame:
    """Score rows with a ``x`` standardized features array; adds ``prediction`` in label
    units. Weights travel to the executors as one broadcast."""
    bc = rows.sparkSession.sparkContext.broadcast({"params": net.params})
    shapes, mean, std = net.shapes, net.label_mean, net.label_std
    out_schema = T.StructType(list(rows.schema.fields) + [T.StructField("prediction", T.DoubleType())])

    def score(frames):
        params = unflatten(bc.value["params"], shapes)
        for pdf in frames:
            if len(pdf) == 0:
                continue
            pred, _ = forward(params, np.stack(pdf["x"].to_numpy()))
            pdf = pdf.copy()
            pdf["prediction"] = pred * std + mean
            yield pdf

    return rows.mapInPandas(score, out_schema)


def standardized_features(rows: DataFrame, names: list[str], mean: np.ndarray, std: np.ndarray) -> F.Column:
    """(x - mean) / max(std, 1e-7) per feature, as one array column (native expression)."""
    parts = [
        (F.col(f"`{n}`") - F.lit(float(mu))) / F.lit(float(max(sd, 1e-7)))
        for n, mu, sd in zip(names, mean, std)
    ]
    return F.array(*parts)

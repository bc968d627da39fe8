"""Language identification with a small convolutional network over bytes, in NumPy.

Texts are cut into windows of a fixed number of bytes. Filters of widths 2, 3 and 4 slide over
each window, each filter keeps its maximum, and a softmax layer turns the maxima into language
probabilities, which are averaged over all windows of a text. Bytes are read in 64 classes
that ignore the case of A to Z and treat all digits and all ASCII marks alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.tables import read_corpus
from leaselens.llm.words import parts, text_bytes, with_column

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
# Most labelled texts that the network learns from; each gives one passage of this length.
SAMPLE_TEXTS = 6000
PASSAGE_CHARS = 400
STEPS, BATCH_SIZE, RATE = 700, 64, 0.01
UNDETERMINED = "und"

# 0 space and controls, 1 to 26 letters, 27 digits, 28 other ASCII, 29 to 63 bytes above 127.
BYTE_CLASS = np.full(256, 28, np.uint8)
BYTE_CLASS[:33] = 0
BYTE_CLASS[ord("0"):ord("9") + 1] = 27
for _case in "Aa":
    BYTE_CLASS[ord(_case):ord(_case) + 26] = np.arange(1, 27)
BYTE_CLASS[128:] = 29 + np.arange(128) % 35
CLASSES = 64


class LanguageNetwork:
    """Filter tables (offset, byte class, filter) per width, and the softmax layer."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.layer = np.zeros((FILTERS * len(WIDTHS) + 1, len(languages)), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        """Adam on the cross entropy. Max pooling sends each filter's gradient to one place."""
        rng, weights = np.random.default_rng(seed), [*self.filters, self.layer]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(windows), BATCH_SIZE)
            x, gradients, pooled, places = windows[pick], [], [], []
            for w, table in zip(WIDTHS, self.filters):
                found = sum(table[j][x[:, j:WINDOW - w + 1 + j]] for j in range(w))
                places.append(found.argmax(1))
                pooled.append(np.take_along_axis(found, places[-1][:, None], 1)[:, 0])
            maxima = np.concatenate([*pooled, np.ones((len(x), 1), np.float32)], 1)
            error = softmax(maxima @ self.layer)
            error[np.arange(len(x)), labels[pick]] -= 1
            back = error @ self.layer[:-1].T / len(x)
            for k, w in enumerate(WIDTHS):
                gradient = np.zeros_like(self.filters[k])
                for j in range(w):
                    np.add.at(gradient[j], (np.take_along_axis(x, places[k] + j, 1), np.arange(FILTERS)),
                              back[:, k * FILTERS:(k + 1) * FILTERS])
                gradients.append(gradient)
            gradients.append(maxima.T @ error / len(x))
            for weight, gradient, (m, v) in zip(weights, gradients, moments):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def pair_tables(self) -> list[np.ndarray]:
        """For each width and each second place in it, the sums for two neighbouring bytes."""
        return [np.stack([(table[j][:, None] + (table[j + 1] if j + 1 < w else 0 * table[j])[None]).reshape(-1, FILTERS)
                          for j in range(0, w, 2)]) for w, table in zip(WIDTHS, self.filters)]

    def probabilities(self, windows: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.int32) * CLASSES + windows[:, 1:]
        maxima = np.ones((len(windows), len(self.layer)), np.float32)
        for k, (w, table) in enumerate(zip(WIDTHS, tables)):
            n = WINDOW - w + 1 - w % 2  # an odd width looks one byte further
            found = table[0].take(pairs[:, :n], axis=0)
            if w > 2:
                found += table[1].take(pairs[:, 2:2 + n], axis=0)
            maxima[:, k * FILTERS:(k + 1) * FILTERS] = found.max(1)
        return softmax(maxima @ self.layer)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def windows_of(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of each filled up with spaces, and each text's first."""
    data, bounds = text_bytes(text)
    first = np.r_[0, np.cumsum(-(-np.diff(bounds) // WINDOW))]
    out = np.zeros(first[-1] * WINDOW, np.uint8)
    classes = BYTE_CLASS[data]
    for at, lo, hi in zip((first * WINDOW).tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        out[at:at + hi - lo] = classes[lo:hi]
    return out.reshape(-1, WINDOW), first


def train_network(labelled: DataFrame) -> LanguageNetwork | None:
    """A network trained on one passage of each of at most ``SAMPLE_TEXTS`` texts of
    ``labelled(doc_id, text, lang)``, picked by a hash of the id; None if there are none."""
    hashed = F.xxhash64("doc_id", F.lit("sample"))
    labelled = labelled.filter("lang IS NOT NULL")
    # Only about twice as many texts as needed, those with the lowest hashes, are sorted.
    share = min(1.0, 2 * SAMPLE_TEXTS / max(labelled.count(), 1))
    highest = min(int(2**64 * share) - 2**63, 2**63 - 1)
    sample = labelled.filter((hashed <= highest) & F.col("text").rlike(r"\p{L}")).select(
        "lang", hashed.alias("order"),
        F.expr(f"substring(text, 1 + pmod(xxhash64(doc_id), greatest(length(text) - {PASSAGE_CHARS}, 1)), {PASSAGE_CHARS})").alias("text"),
    ).orderBy("order", "lang").limit(SAMPLE_TEXTS).toArrow().combine_chunks()
    if not len(sample):
        return None
    langs = sample["lang"].to_pylist()
    network = LanguageNetwork(sorted(set(langs)))
    windows, first = windows_of(sample["text"])
    labels = np.repeat([network.languages.index(x) for x in langs], np.diff(first))
    network.fit(windows, labels)
    return network


def with_language(documents: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """``documents(text, ...)`` with ``lang_pred`` and ``score``, the mean probability of that
    language over the whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is everything if nothing
    could be learned. Columns that are already called so are replaced; all others are kept.
    """
    base = documents.drop("lang_pred", "score").withColumns({
        "lang_pred": F.when(F.col("text").rlike(r"\p{L}"), "").otherwise(UNDETERMINED), "score": F.lit(0.0)})
    if network is None:
        return base.withColumn("lang_pred", F.lit(UNDETERMINED))
    schema = base.schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, names = network.pair_tables(), np.array(network.languages, object)
        for batch in parts(batches, "text", 1 << 21):
            windows, first = windows_of(batch["text"])
            sums = np.zeros((len(windows) + 1, len(names)))
            for at in range(0, len(windows), 128):
                sums[at + 1:at + 129] = network.probabilities(windows[at:at + 128], tables)
            sums = np.cumsum(sums, 0)
            mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
            known = np.array([x != UNDETERMINED for x in batch["lang_pred"].to_pylist()], bool)
            batch = with_column(batch, "lang_pred", pa.array(np.where(known, names[mean.argmax(1)], UNDETERMINED), pa.string()))
            yield with_column(batch, "score", pa.array(np.where(known, np.clip(mean.max(1), 0, 1), 0.0)))

    return base.mapInArrow(predict, schema)


def predicted_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language. One document in four, by its id, is held out of
    the training sample."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.expr("coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"))
    network = train_network(documents.filter("NOT held_out"))
    return with_language(documents.select("doc_id", "held_out", "text"), network).drop("text")

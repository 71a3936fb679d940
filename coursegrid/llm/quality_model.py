"""A quality score learned from labelled documents: kernel ridge regression on text statistics.

A Gaussian kernel over a few statistics of each text is approximated by random Fourier features,
which turns the kernel model into a linear one. Its normal equations are sums over documents, so
every partition adds up its own share and only the sums travel. The raw score is then mapped to a
probability by isotonic regression on documents that the weights were not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.tables import slices, stored, texts

FEATURES = 256
BANDWIDTH = 3.0
RIDGE = 1.0
#: Labelled documents to learn from; with more, a hash of the doc_id picks about so many.
TRAINING_ROWS = 200_000
TASKS = 16
BINS = 1000
SEED = 7

STATISTICS = (
    "words", "word_length", "distinct_words", "top_word", "upper", "digits", "symbols", "marks", "other_bytes",
    "line_words", "repeated_lines", "repeated_pairs",
)
CLASSES = np.zeros((256, 5))
for _column, _bytes in enumerate((range(65, 91), range(48, 58), b"#*$%&|<>@^~_=+{}[]\\/", b"!?.,;:'\"()-", range(128, 256))):
    CLASSES[list(_bytes), _column] = 1


def statistics(text: str | None) -> list[float]:
    """The numbers in ``STATISTICS`` for one whole text; all zero without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    times: dict[bytes, int] = {}
    for word in words:
        times[word] = times.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASSES / len(data)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        np.log1p(n), len(data) / n, len(times) / n, max(times.values()) / n, *np.sqrt(shares),
        np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines), 1 - pairs / max(1, n - 1),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return texts(docs).mapInArrow(measure, "doc_id long, statistics array<double>")


class Model(NamedTuple):
    """Scaling, random features, weights and calibration; a few thousand numbers in all."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos((rows - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.raw, self.probability)


def isotonic(values: np.ndarray, means: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve through ``means`` over rising ``values`` with the least squared error."""
    merged: list[list[float]] = []
    for value, mean, count in zip(values, means, counts, strict=True):
        merged.append([value * count, mean * count, count])
        while len(merged) > 1 and merged[-2][1] * merged[-1][2] >= merged[-1][1] * merged[-2][2]:
            last = merged.pop()
            merged[-1] = [a + b for a, b in zip(merged[-1], last, strict=True)]
    table = np.array(merged)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def fitted(rows: DataFrame) -> Model:
    """A model from ``rows`` with statistics, quality and calibrate; without rows it answers 0.5."""
    random = np.random.default_rng(SEED)
    n = len(STATISTICS)
    vector = array_to_vector("statistics")
    spread = rows.groupBy(F.lit(1)).agg(Summarizer.metrics("mean", "std").summary(vector).alias("s")).select("s.*").first()
    mean, scale = (np.array(spread[0]), np.array(spread[1])) if spread else (np.zeros(n), np.ones(n))
    model = Model(
        mean, np.where(scale > 1e-9, scale, 1.0), random.normal(size=(n, FEATURES)) / BANDWIDTH,
        random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    if not spread:
        return model

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(np.array(batch.column(0).to_pylist()))
                total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["row", "sums"])

    shares = rows.where("not calibrate").select("statistics", "quality").mapInArrow(sums, "row long, sums array<double>")
    added = shares.groupBy("row").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("row").collect()
    total = np.array([r["sums"] for r in added])
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1]))

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = model.features(np.array(batch.column(0).to_pylist())) @ model.weights
                yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.round(raw * BINS), -BINS, 2 * BINS).astype(np.int64)), batch.column(1)], ["bin", "quality"])

    held = rows.where("calibrate").select("statistics", "quality").mapInArrow(raw_scores, "bin long, quality double")
    bins = np.array(held.groupBy("bin").agg(F.avg("quality"), F.count("*")).orderBy("bin").collect(), float).reshape(-1, 3)
    if not len(bins):
        return model._replace(raw=np.array([0.0, 1.0]), probability=np.array([0.0, 1.0]))
    raw, probability = isotonic(bins[:, 0] / BINS, bins[:, 1], bins[:, 2])
    return model._replace(raw=raw, probability=probability)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """The chance that each text is of good quality: doc_id, held_out, score, predicted.

    The fold of a document is the CRC-32 of its doc_id, written as text, modulo ``folds``. Labels of
    fold 0 are not used; fold 1 calibrates and the others fit the weights. Labels that are NULL are
    left out. Every row of ``docs`` gets a score, also one without text.
    """
    measured = stored(text_statistics(docs), "text-statistics")
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    rows = measured.join(known.where(fold != 0), "doc_id")
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(rows.select("statistics", "quality", (fold == 1).alias("calibrate")).repartition(TASKS), "labelled-statistics")
    model = fitted(rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.score(np.array(batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    scored = measured.mapInArrow(score, "doc_id long, score double")
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

"""The language of a text, by sparse multinomial logistic regression on character n-grams.

Texts are lower-cased and their runs of one to three characters counted in a fixed number of
buckets, weighted by how few documents have them (TF-IDF over all training documents). Weights are
learned by the follow-the-regularized-leader rule, whose elastic-net penalty keeps most of them at
zero. Several tasks learn from a share of the training sample each, and their weights are averaged.
A temperature fitted on further documents turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.tables import slices, texts

BUCKETS = 1 << 15
#: Documents that weights and temperature are learned from. They are shared out by how often a language
#: occurs, but each language gets LEAST_ROWS, or all it has. A hash of the doc_id picks about so many.
TRAINING_ROWS = 16_000
CALIBRATION_ROWS = 4_000
LEAST_ROWS = 100
TASKS = 8
EPOCHS = 2
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.1
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the text's n-grams, and how often each occurs."""
    letters = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    runs, found = letters.astype(np.uint64), []
    for n in range(1, 4):
        found.append((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49))
        runs = (runs[:-1] << np.uint64(21)) + letters[n:] if len(runs) else runs
    times = np.bincount(np.concatenate(found).astype(np.int64), minlength=BUCKETS)
    used = np.flatnonzero(times)
    return used, times[used]


def weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used, times = counts(text)
    values = (1 + np.log(times)) * idf[used]
    return used, values / max(1e-12, np.sqrt(values @ values))


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


class Leader:
    """Follow-the-regularized-leader state for all languages: each weight follows from two sums."""

    def __init__(self, languages: int):
        self.pulls = np.zeros((BUCKETS, languages), np.float32)
        self.squares = np.zeros((BUCKETS, languages), np.float32)

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        pulls = self.pulls[rows]
        shrunk = np.sign(pulls) * np.maximum(np.abs(pulls) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(self.squares[rows])) / ALPHA + L2)

    def learn(self, rows: np.ndarray, values: np.ndarray, language: int) -> None:
        weights = self.weights(rows)
        error = softmax(values @ weights)
        error[language] -= 1
        slope = values[:, None] * error
        more = self.squares[rows] + slope**2
        self.pulls[rows] += slope - (np.sqrt(more) - np.sqrt(self.squares[rows])) / ALPHA * weights
        self.squares[rows] = more


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``docs`` each bucket occurs, and how many documents there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                seen[counts(text)[0]] += 1
                seen[BUCKETS] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "docs"])

    rows = docs.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs")).collect()
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows:
        found[bucket] = n
    return found[:BUCKETS], int(found[BUCKETS])


def sampled(training: DataFrame, counts_: dict[str, int], rows: int) -> DataFrame:
    """About ``rows`` of ``training``, whose languages occur ``counts_`` times; more if many languages are rare."""
    total = sum(counts_.values())
    # A 64-bit hash of the doc_id lies at or under the limit with the wanted chance, however small that is.
    chances = {lang: min(1.0, max(rows / total, LEAST_ROWS / n)) for lang, n in counts_.items()}
    limits = [(lang, min(2**63 - 1, int(chance * 2**64) - 2**63)) for lang, chance in chances.items()]
    table = training.sparkSession.createDataFrame(limits, "lang string, most long")
    return training.join(F.broadcast(table), "lang").where(F.xxhash64("doc_id") <= F.col("most")).select("text", "lang")


def learned(sample: DataFrame, languages: list[str], idf: np.ndarray) -> np.ndarray:
    """Weights per bucket and language, averaged over tasks that each see a share of ``sample``.

    Only weights other than zero leave a task, and Spark adds them up.
    """
    number = {name: i for i, name in enumerate(languages)}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(*weighted(t, idf), number[x]) for b in slices(batches) for t, x in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        state = Leader(len(languages))
        for epoch in range(EPOCHS):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                state.learn(*rows[i])
        if rows:
            weights = state.weights().ravel()
            used = np.flatnonzero(weights)
            # The place -1 counts the texts.
            columns = [pa.array(np.append(used, -1)), pa.array(np.append(weights[used] * float(len(rows)), len(rows)))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "weight"])

    sums = sample.repartition(TASKS).mapInArrow(learn, "place long, weight double").groupBy("place").agg(F.sum("weight").alias("weight"))
    found = sums.toArrow()
    places, weights = (c.to_numpy() for c in found.columns)
    total = np.zeros(BUCKETS * len(languages), np.float32)
    total[places[places >= 0]] = weights[places >= 0] / max(1.0, weights[places < 0].sum())
    return total.reshape(BUCKETS, len(languages))


def temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of ``scores`` under which the true languages are likeliest."""
    choices = np.geomspace(0.02, 20, 200)
    if not len(truth):
        return 1.0
    return float(min(choices, key=lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).sum()))


def predicted_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """The likeliest language of each text: doc_id, held_out, lang_pred, score (its probability).

    The fold of a document is the CRC-32 of its doc_id, written as text, modulo ``folds``; nothing is
    learned from fold 0, and lang is read nowhere else. A text that is NULL or has no letters gets
    ``und`` with score 1, and so does every text, with score 0, if no language is known to learn from.
    Every language is learned, however rare. Repeated rows count as often as they occur, and an empty
    table gives an empty one.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    rows = texts(docs, "lang").withColumn("fold", fold)
    training = rows.where("fold != 0 and lang is not null")
    table = {r["lang"]: r["count"] for r in training.groupBy("lang").count().collect()}
    languages = sorted(table)

    having, n = document_frequencies(training)
    idf = np.log((1 + n) / (1 + having)) + 1
    # Fold 1 is for the temperature; a language found only there has no weights.
    weights = learned(sampled(training.where("fold != 1"), table, TRAINING_ROWS), languages, idf) if languages else np.zeros((BUCKETS, 1))
    number = {name: i for i, name in enumerate(languages)}
    shared = docs.sparkSession.sparkContext.broadcast((weights, idf))

    def scores(texts_: list[str]) -> np.ndarray:
        weights, idf = shared.value
        found = [weighted(t, idf) for t in texts_]
        return np.array([values @ weights[used] for used, values in found]).reshape(len(texts_), -1)

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(scores(batch.column(0).to_pylist())), pa.list_(pa.float64())), batch.column(1)], ["scores", "lang"])

    held = sampled(training.where("fold = 1"), table, CALIBRATION_ROWS * folds) if languages else training.select("text", "lang").limit(0)
    pairs = held.mapInArrow(calibrate, "scores array<double>, lang string").collect()
    divisor = temperature(np.array([s for s, _ in pairs]), np.array([number[x] for _, x in pairs], int))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            whole = batch.column(1).to_pylist()
            chances = softmax(scores(whole) / divisor)
            best = chances.argmax(axis=1) if len(whole) else []
            names, values = [], []
            for i, text in enumerate(whole):
                read = bool(languages) and has_letter(text)
                names.append(languages[best[i]] if read else UNKNOWN)
                values.append(float(chances[i, best[i]]) if read else float(not has_letter(text)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(values, pa.float64())], ["doc_id", "lang_pred", "score"])

    found = texts(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")

"""Quality of documents by logistic regression over hashed word n-grams.

The features of a text are its words, pairs of words, and runs of one to three
word outlines. An outline keeps punctuation and what kind of letters a word has,
and a word that repeats its predecessor has an outline of its own, so capitals,
symbols and repetition show in any vocabulary. Weights come from
follow-the-regularised-leader updates, which leave most at zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.llm import words
from roadfacts.llm.calibration import DECISION, Scale, fitted_scale
from roadfacts.llm.labelling import chosen_labels, known_labels, labelled_texts

SLOTS = 1 << 20
#: The regression is fitted on so many labelled documents at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
#: Each learner gets about so many of them; the learners' weights are averaged.
LEARNER_DOCUMENTS = 5_000
PASSES = 2
RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 0.05, 0.1

_REPEATED = np.uint64(0x5851F42D4C957F2D)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots and values of each text's features; the values have unit length."""
    split = words.split(texts)
    hashes, outlines = split.hashes(), split.shapes()
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[split.bounds[:-1][split.bounds[:-1] < len(again)]] = False
    outlines[again] = _REPEATED
    kinds = [words.ngrams(hashes, split.bounds, n) for n in (1, 2)]
    kinds += [words.ngrams(outlines, split.bounds, n) for n in (1, 2, 3)]
    kinds = [((h % np.uint64(SLOTS)).astype(np.int64), bounds) for h, bounds in kinds]
    for i in range(len(texts)):
        found = np.concatenate([h[bounds[i] : bounds[i + 1]] for h, bounds in kinds])
        slots, counts = np.unique(found, return_counts=True)
        values = np.log1p(counts)
        yield slots, values / max(math.sqrt(values @ values), 1e-12)


class Learner:
    """Follow-the-regularised-leader updates for logistic loss."""

    def __init__(self):
        self._z, self._n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self._z[slots]
        pull = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -pull / ((SMOOTHING + np.sqrt(self._n[slots])) / RATE + L2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> float:
        """Update on one text; return the log-odds it had before."""
        slots, values = np.append(slots, SLOTS), np.append(values, 1.0)  # the last slot is the intercept
        w = self.weights(slots)
        odds = float(w @ values)
        slope = (1 / (1 + math.exp(-max(min(odds, 35.0), -35.0))) - label) * values
        n = self._n[slots]
        self._z[slots] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / RATE * w
        self._n[slots] = n + slope**2
        return odds


@dataclass
class QualityModel:
    weights: np.ndarray
    scale: Scale

    def scores(self, texts: pa.Array) -> np.ndarray:
        odds = [self.weights[slots] @ values + self.weights[SLOTS] for slots, values in features(texts)]
        return self.scale(np.array(odds, float))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on one partition, whose rows come once for every pass, so that none has to be kept.

    Yields the weights, then the log-odds of each text before it was first learned, in slot -1.
    """
    learner, odds, labels = Learner(), [], []
    for batch in batches:
        for part in words.slices(batch, "text"):
            rows = zip(features(part.column("text")), part.column("label").to_pylist(), part.column("turn").to_pylist(), strict=True)
            for found, label, turn in rows:
                before = learner.learn(*found, label)
                if not turn:
                    odds.append(before)
                    labels.append(label)
    if not odds:
        return
    weights = learner.weights()
    slots = np.flatnonzero(weights)
    later = slice(len(odds) // 4, None)  # the first are judged by a learner that knows nothing yet
    judged = np.array(labels, np.int32)[later]
    yield _rows(slots, weights[slots] * len(odds), np.full(len(slots), -1))
    yield _rows(np.full(len(judged), -1), np.array(odds)[later], judged)
    yield _rows(np.array([-2]), np.array([float(len(odds))]), np.array([-1]))


def _rows(slots: np.ndarray, values: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(slots, pa.int64()), pa.array(values, pa.float64()), pa.array(labels, pa.int32())]
    return pa.record_batch(columns, names=["slot", "value", "label"])


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Fit on at most ``TRAINING_DOCUMENTS`` labelled documents. ``labels`` has the id column and ``label``, 1 for good.

    Null labels and labels without a document are passed over. With documents
    of one class only, every text gets that class.
    """
    chosen = chosen_labels(known_labels(labels, id_column), TRAINING_DOCUMENTS)
    learners = max(1, chosen.count() // LEARNER_DOCUMENTS)
    trained = (
        labelled_texts(documents, chosen, id_column, text_column)
        .withColumn("learner", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(learners)))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
        .repartition(learners, "learner")
        .sortWithinPartitions("turn", F.xxhash64("id"))
        .select("text", "label", "turn")
        .mapInArrow(_train, "slot long, value double, label int")
        .groupBy("slot", "label", F.when(F.col("slot") == -1, F.col("value")).alias("odds"))
        .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n"))
        .toPandas()
    )
    weights = np.zeros(SLOTS + 1)
    own = trained[trained["slot"] >= 0]
    weights[own["slot"]] = own["value"] / max(trained.loc[trained["slot"] == -2, "value"].sum(), 1)
    judged = trained[trained["slot"] == -1]
    return QualityModel(weights, fitted_scale(judged["odds"], judged["label"], judged["n"]))


def score(documents: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 from a score of 0.3 on, to every row.

    Whole texts are scored. Null and empty texts have no feature and get the score of the intercept.
    All columns are kept, but for any that already has one of the two names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        parts = words.slices(pa.record_batch([texts], names=["text"]), "text")
        found = [shared.value.scores(part.column("text")) for part in parts]
        return pa.array(np.concatenate([np.zeros(0), *found]), pa.float64())

    scored = documents.withColumn("score", F.arrow_udf(scores, "double")(F.col(text_column).cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))

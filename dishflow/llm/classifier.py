"""Text quality classifier: logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, one document at
a time, and most stay exactly zero. Runs of letters and digits and runs of
punctuation are words of their own, so marks glued to words are seen as such.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow.llm.words import hashed_words, kinds_of, windows

BITS = 18
LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
KINDS = kinds_of(LETTERS, bytes(b for b in range(33, 127) if b not in LETTERS))
REPEATED = np.uint64(0x2545F4914F6CDD1D)


def hashed_features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's words and word pairs in the weight vector.

    A pair of equal words counts as a repeat, whatever the word. Values have unit length.
    """
    pairs = np.where(words[1:] == words[:-1], REPEATED, windows(words, 2))
    places, counts = np.unique(np.concatenate([words, pairs]) >> np.uint64(64 - BITS), return_counts=True)
    values = np.sqrt(counts)
    return places.astype(np.int32), (values / max(np.sqrt((values * values).sum()), 1.0)).astype(np.float32)


@dataclass
class FollowTheLeader:
    """Logistic regression with per-coordinate learning rates and sparse weights."""

    rate: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01

    def __post_init__(self) -> None:
        self.pull, self.seen = (np.zeros((1 << BITS) + 1) for _ in range(2))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        step = (self.beta + np.sqrt(self.seen[at])) / self.rate + self.l2
        return np.where(np.abs(pull) > self.l1, (np.sign(pull) * self.l1 - pull) / step, 0.0)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        at, x = np.append(places, 1 << BITS), np.append(values, 1.0)
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        grown = self.seen[at] + gradient * gradient
        self.pull[at] += gradient - (np.sqrt(grown) - np.sqrt(self.seen[at])) / self.rate * w
        self.seen[at] = grown


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, rows in hashed_words(batch.column(0), kinds=KINDS):
            found = [hashed_features(words[rows[k]: rows[k + 1]]) for k in range(len(rows) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.list_(pa.int32())),
                                              pa.array([f[1] for f in found], pa.list_(pa.float32())),
                                              batch.column(1).slice(first, len(found))], ["places", "values", "label"])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", rows: int = 8000, passes: int = 3, seed: int = 5) -> np.ndarray:
    """Learn weights from about ``rows`` labelled documents, chosen at random by id.

    This bound keeps training on one machine; null labels are left out. Without
    any labelled document all weights are zero, and every score is 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    share = rows / max(known.count(), 1)
    chosen = known.where(F.xxhash64(F.lit(seed), id_col) / F.lit(2.0**64) + 0.5 < share)
    text = docs.join(F.broadcast(chosen), id_col).select(text_col, "label")
    examples = text.mapInArrow(_features, "places array<int>, values array<float>, label int").toArrow()
    places, values = (examples.column(k).combine_chunks() for k in ("places", "values"))
    label = examples.column("label").to_numpy()
    flat, weight = places.flatten().to_numpy(), values.flatten().to_numpy()
    ends = np.r_[0, np.cumsum(pa.compute.list_value_length(places).to_numpy(zero_copy_only=False))]
    model, order = FollowTheLeader(), np.random.default_rng(seed)
    sums = np.add.reduceat(np.append(flat.astype(np.int64), 0), ends[:-1]) if len(label) else np.zeros(0)
    by_content = np.lexsort((label, sums, np.diff(ends)))  # so that the order doesn't depend on the partitions
    for _ in range(passes):
        for k in order.permutation(by_content):
            model.learn(flat[ends[k]: ends[k + 1]], weight[ends[k]: ends[k + 1]], int(label[k]))
    return model.weights().astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                  *carried: Column) -> DataFrame:
    """Score every text from 0 to 1; higher means that label 1 is likelier.

    Returns ``<id_col>``, the ``carried`` columns and ``score``. Null and empty texts get the
    score of a document without words. Nothing but the text enters a score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            for first, words, rows in hashed_words(batch.column(0), kinds=KINDS):
                total = np.full(len(rows) - 1, w[-1], np.float64)
                for k in range(len(total)):
                    places, values = hashed_features(words[rows[k]: rows[k + 1]])
                    total[k] += w[places] @ values
                yield pa.RecordBatch.from_arrays([c.slice(first, len(total)) for c in batch.columns[1:]]
                                                 + [pa.array(1 / (1 + np.exp(-total)))], [*batch.schema.names[1:], "score"])

    given = docs.select(F.col(text_col).alias("__text"), id_col, *carried)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields[1:])
    return given.mapInArrow(run, f"{kept}, score double")

"""Quality classifier: logistic regression on hashed word n-grams, trained by FTRL-proximal.

A document's tokens are its runs of word characters and its runs of other
visible characters, so that ornament and markup count like words.  Each token
and each pair of successive tokens is a feature, hashed to ``2**BITS`` slots.
The model is a single weight array; a score is a sparse dot product, taken for
a whole batch of documents as sums over slices of looked-up weights.

Training reads a bounded sample of labelled documents in one task.  Scoring
is a map over the document table: no shuffle, memory bounded by one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.samples import fold, labelled_sample
from payscope.llm.text import IN_WORD, LOWER, grams, runs, segment_sums, slices, span_hashes, text_bytes
from payscope.sources.tables import read_table

BITS = 20
SAMPLE = 12_000
THRESHOLD = 0.7

#: 0 white space and control, 1 word characters, 2 other visible characters.
_KIND = np.where(IN_WORD[LOWER], 1, np.where(np.arange(256) > 32, 2, 0)).astype(np.uint8)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all documents, and where each document's slots start.

    Token ``i`` gives its own slot and that of its pair with the next token.
    All pairs of one token with itself share a slot, so that stuttering text is
    recognised whatever it repeats.  The last token of a document is not paired
    with the next document's first.
    """
    starts, ends, first = runs(_KIND[data], offsets)
    single = span_hashes(data, starts, ends)
    pair = np.r_[grams(single, 2), single[-1:]]
    pair[:-1][single[1:] == single[:-1]] = 0
    last = first[1:][first[1:] > first[:-1]] - 1
    pair[last] = single[last]
    slots = np.empty(2 * len(single), np.int64)
    slots[0::2] = single >> np.uint64(64 - BITS)
    slots[1::2] = pair >> np.uint64(64 - BITS)
    return slots, 2 * first


def train(texts: list[np.ndarray], labels: np.ndarray, passes: int = 3, alpha: float = 0.3, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.05, seed: int = 7) -> np.ndarray:
    """Weights of the logistic model; ``texts`` are arrays of feature slots, the last weight is the bias.

    FTRL-proximal keeps per slot the sum of squared gradients ``n`` and the
    adjusted gradient sum ``z``, from which the weight follows; slots whose
    ``z`` stays below ``l1`` keep weight 0.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(seed)
    rows = []
    for slots in texts:
        at, count = np.unique(slots, return_counts=True)
        rows.append((np.r_[at, 1 << BITS].astype(np.int32), np.r_[count / np.sqrt(max(1, len(slots))), 1.0].astype(np.float32)))
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None)).astype(np.float32)


def score(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of good quality for each document; an empty one gets the bias alone."""
    slots, first = features(data, offsets)
    dot = segment_sums(weights[slots], first) / np.sqrt(np.maximum(1, np.diff(first)))
    return 1 / (1 + np.exp(-np.clip(dot + weights[-1], -35, 35)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Train on at most about ``sample`` labelled documents (``labels``: doc_id, label).

    With no usable label at all the model is all zeros and scores 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, y = [], []
        for batch in slices(batches):
            slots, first = features(*text_bytes(batch.column("text")))
            texts += [slots[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            y += batch.column("label").to_pylist()
        yield pa.RecordBatch.from_pydict({"weights": [train(texts, np.array(y, float)).tobytes()]})

    rows = labelled_sample(docs, labels, sample).mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every document; null and empty texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            got = score(shared.value, *text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(got)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold.

    Returns ``doc_id``, ``held_out`` (the fold that training never sees),
    ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7 on).
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = fit_quality(docs, labels.filter(fold("doc_id", 4) != 2))
    return score_quality(docs, weights).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )

"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text.  The other also knows what toxic
text repeats and ordinary text does not say.  Each short window of a document
is compressed with both: the bytes that the second dictionary saves measure
how toxic the window is.  A document's largest savings, and how many of its
windows save much, are turned into a probability by a logistic calibration on
labelled documents that neither dictionary has seen.

Training reads a bounded sample of labelled documents in one task.  Scoring
is a map over whole texts without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.samples import fold, labelled_sample
from payscope.llm.text import slices
from payscope.sources.tables import read_table

SAMPLE = 12_000
THRESHOLD = 0.3
WINDOW, STEP = 64, 48
ORDINARY_BYTES, TOXIC_BYTES = 16_384, 2_048
#: Bytes saved in a window that count as a sign, and as a strong sign.
SIGN, STRONG = 4, 6

_GAP = re.compile(rb"[^0-9a-z\x80-\xff]+")


class Model(NamedTuple):
    """The two dictionaries and the calibration: centre, scale and weights of a document's features."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def plain(text: str | None) -> bytes:
    """Lower-case words between single spaces, with a space at both ends."""
    return b" " + _GAP.sub(b" ", (text or "").lower().encode()).strip() + b" "


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a trained dictionary; the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Matches shorter than six bytes are chance in text made of common syllables.
    params = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=15, chain_log=15, search_log=4, min_match=6, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=params)


def toxic_terms(toxic: list[bytes], ordinary: list[bytes]) -> set[bytes]:
    """Words that several toxic texts share and ordinary texts lack.

    Copies of one text count once: a text whose rare words were mostly seen in
    an earlier one adds nothing.
    """
    common = Counter(w for text in ordinary for w in set(text.split()))
    met: set[bytes] = set()
    found: Counter[bytes] = Counter()
    texts = 0
    for text in toxic:
        rare = {w for w in text.split() if len(w) > 2 and common[w] <= 1}
        if rare and 2 * len(rare & met) > len(rare):
            continue
        met |= rare
        found.update(rare)
        texts += 1
    return {w for w, n in found.items() if n >= max(3, 0.01 * texts)}


def savings(pair: tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor], text: bytes) -> list[float]:
    """Features of one normalised text, from the bytes saved in each of its windows."""
    ordinary, toxic = pair
    windows = [text[a : a + WINDOW] for a in range(0, max(1, len(text) - (WINDOW - STEP)), STEP)]
    saved = sorted((len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows), reverse=True)
    signs = sum(s >= SIGN for s in saved)
    return [saved[0], sum(saved[:3]), np.log1p(signs), np.log(len(saved)), float(saved[0] >= STRONG)]


def train(texts: list[bytes], labels: np.ndarray) -> Model:
    """Train dictionaries on three quarters of the texts and calibrate on the rest."""
    part = np.arange(len(texts)) % 4 == 3
    ordinary = [t for t, y, p in zip(texts, labels, part, strict=True) if not y and not p]
    toxic = [t for t, y, p in zip(texts, labels, part, strict=True) if y and not p]
    terms = toxic_terms(toxic, ordinary)
    said = [b" " + b" ".join(w for w in t.split() if w in terms) + b" " for t in toxic]
    base = _dictionary([t[a : a + 256] for t in ordinary[:3000] for a in range(0, min(len(t), 2048), 256)], ORDINARY_BYTES)
    extra = base + _dictionary([s for s in said if s.strip()], TOXIC_BYTES)
    pair = _compressor(base), _compressor(extra)
    held = np.flatnonzero(part) if len({*labels[part]}) == 2 else np.arange(len(texts))
    x = np.array([savings(pair, texts[i]) for i in held]).reshape(-1, 5)
    y = labels[held]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.c_[(x - centre) / scale, np.ones(len(x))]
    weights = np.zeros(z.shape[1])
    for _ in range(50):  # Newton steps of a logistic regression with a slight ridge
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -35, 35)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, z.T @ (y - p) - 0.01 * weights)
    return Model(base, extra, centre, scale, weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Train on at most about ``sample`` labelled documents (``labels``: doc_id, label).

    Returns None if the labels do not hold both kinds of text.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, y = [], []
        for batch in batches:
            texts += [plain(t) for t in batch.column("text").to_pylist()]
            y += batch.column("label").to_pylist()
        if len({*y}) == 2:
            model = train(texts, np.array(y, float))
            yield pa.RecordBatch.from_pydict({"model": [[x if isinstance(x, bytes) else x.tobytes() for x in model]]})

    rows = labelled_sample(docs, labels, sample).mapInArrow(fit, "model array<binary>").collect()
    if not rows:
        return None
    base, extra, *rest = rows[0].model
    return Model(bytes(base), bytes(extra), *(np.frombuffer(x) for x in rest))


def with_toxicity(docs: DataFrame, model: Model | None, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each ``text`` in column ``name``; without a model it is 0."""
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, extra, centre, scale, weights = shared.value
        pair = _compressor(base), _compressor(extra)
        for batch in slices(batches):
            x = np.array([savings(pair, plain(t)) for t in batch.column("text").to_pylist()])
            score = 1 / (1 + np.exp(-np.clip((x - centre) / scale @ weights[:-1] + weights[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity labels outside the held-out fold, as ``doc_id`` and ``label``."""
    labels = read_table(spark, data_dir, "labels").filter(fold("doc_id", 4) != 2)
    return labels.select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold.

    Returns ``doc_id``, ``held_out`` (the fold that training never sees),
    ``score`` (0 to 1; null and empty texts are scored too) and ``predicted``
    (1 from a score of 0.3 on).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir))).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    name = "_toxicity"
    while name in docs.columns:
        name += "_"
    return with_toxicity(docs, model, name).filter(F.col(name) < THRESHOLD).drop(name)

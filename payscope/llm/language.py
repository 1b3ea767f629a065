"""Language identification with one Bloom filter per language, stored bit-sliced.

Slot ``s`` of the filter array is a 64-bit mask whose bit ``l`` is bit ``s`` of
language ``l``'s Bloom filter.  One lookup of an n-gram (the AND of its
``HASHES`` slots) therefore returns every language that contains it.  A
document's hits are counted per language, the hits expected from false
positives are taken off, and the language with the largest share wins.

The filters have a fixed size and are filled from a bounded sample of each
language; predicting is a map over the document table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.samples import fold
from payscope.llm.text import IN_WORD, LOWER, mix, segment_sums, slices, text_bytes
from payscope.sources.tables import read_table

SLOT_BITS = 22
HASHES = 2
SIZES = (3, 5)
SAMPLE = 3_000
#: An n-gram belongs to a language if it is at least this common there, compared with where it is most common.
SHARE = 0.2
UNKNOWN = "und"

#: Words keep their bytes, digits and everything between words become one separator.
_LETTERS = np.where(IN_WORD & ~((np.arange(256) >= 48) & (np.arange(256) <= 57)), np.arange(256), 32).astype(np.uint8)[LOWER]


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the byte n-grams of all documents, separators squeezed, and where each document's start.

    Every document ends in a separator, so that its last word has an end and no
    n-gram reaches into the next document's words: those that start in one
    document and end in another are replaced by 0, which no filter holds.
    """
    letters = np.insert(_LETTERS[data], offsets[1:], 32)
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    ends = offsets[1:] + np.arange(1, len(offsets))
    keep[ends - 1] = True
    at = np.r_[0, np.cumsum(keep)][np.r_[0, ends]]
    text = letters[keep].astype(np.uint64)
    out = np.zeros((len(SIZES), len(text)), np.uint64)
    value = np.zeros(len(text), np.uint64)
    for n in range(1, max(SIZES) + 1):
        value[: len(text) - n + 1] = (value[: len(text) - n + 1] << np.uint64(8)) | text[n - 1 :] if n <= len(text) else 0
        if n in SIZES:
            row = out[SIZES.index(n)]
            row[:] = mix(value + np.uint64(n << 56))
            for back in range(1, n):  # windows that reach over a document's end
                row[np.maximum(at[:-1], at[1:] - back)[at[1:] > at[:-1]]] = 0
    return out, at


class LanguageFilters:
    """Bit-sliced Bloom filters of up to 64 languages."""

    def __init__(self, names: list[str], masks: np.ndarray) -> None:
        self.names, self.masks = names, masks
        bits = [(masks >> np.uint64(k)) & np.uint64(1) for k in range(len(names))]
        self.false_rate = np.array([b.mean() ** HASHES for b in bits])

    @classmethod
    def fit(cls, texts: dict[str, list[pa.Array]]) -> LanguageFilters:
        """Fill the filters from the texts of each language."""
        names = sorted(texts)
        if len(names) > 64:
            raise ValueError("one filter array holds 64 languages at most")
        counts: list[tuple[np.ndarray, np.ndarray]] = []
        for name in names:
            found = [ngrams(*text_bytes(t))[0].ravel() for t in texts[name]]
            grams, count = np.unique(np.concatenate(found), return_counts=True)
            counts.append((grams, count / count.sum()))
        every = np.unique(np.concatenate([g for g, _ in counts])) if names else np.empty(0, np.uint64)
        most = np.zeros(len(every))
        for grams, rate in counts:
            at = np.searchsorted(every, grams)
            most[at] = np.maximum(most[at], rate)
        masks = np.zeros(1 << SLOT_BITS, np.uint64)
        for k, (grams, rate) in enumerate(counts):
            own = grams[(rate >= SHARE * most[np.searchsorted(every, grams)]) & (grams != 0)]
            for slot in cls.slots(own):
                masks[slot] |= np.uint64(1 << k)
        return cls(names, masks)

    @staticmethod
    def slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(HASHES):
            yield (hashes >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for a null or one without a letter."""
        data, offsets = text_bytes(column)
        hashes, at = ngrams(data, offsets)
        shares = np.zeros((len(self.names), len(column)))
        n = np.maximum(1, len(SIZES) * np.diff(at))
        for row in hashes:
            first, *rest = self.slots(row)
            found = self.masks[first]
            for slot in rest:
                found &= self.masks[slot]
            found[row == 0] = 0
            for k in range(len(self.names)):
                shares[k] += segment_sums((found >> np.uint64(k)) & np.uint64(1), at)
        rate = self.false_rate[:, None]
        shares = np.maximum(0, (shares / n - rate) / (1 - rate))
        best = shares.argmax(axis=0)
        score = shares.max(axis=0) / np.maximum(shares.sum(axis=0), 1e-9)
        low = LOWER[data]
        plain = segment_sums((low >= 97) & (low <= 122), offsets) > 0
        names = []
        for i, k in enumerate(best):
            lettered = plain[i] or any(c.isalpha() for c in column[i].as_py() or "")
            names.append(self.names[k] if lettered else UNKNOWN)
            score[i] *= lettered
        return names, np.minimum(score, 1.0)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageFilters | None:
    """Filters learnt from about ``sample`` documents of each language at most (``docs``: doc_id, text, lang).

    Rows without a language are left out.  Returns None if no row has one.
    """
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    cuts = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1, sample / n) * 2**32))])
    part = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < F.element_at(cuts, F.col("lang")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, list[pa.Array]] = {}
        for batch in slices(batches):
            column, langs = batch.column("text"), np.array(batch.column("lang").to_pylist())
            for name in set(langs.tolist()):
                texts.setdefault(name, []).append(column.filter(pa.array(langs == name)))
        if texts:
            got = LanguageFilters.fit(texts)
            yield pa.RecordBatch.from_pydict({"names": [got.names], "masks": [got.masks.tobytes()]})

    rows = part.select("text", "lang").repartition(1).mapInArrow(fit, "names array<string>, masks binary").collect()
    return LanguageFilters(rows[0].names, np.frombuffer(rows[0].masks, np.uint64)) if rows else None


def identify(docs: DataFrame, filters: LanguageFilters | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document."""
    if filters is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((filters.names, filters.masks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageFilters(*shared.value)
        for batch in slices(batches):
            names, score = own.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the languages outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` (``und`` for a text that is
    null or has no letter) and ``score`` (0 to 1: the language's share of the
    corrected hits of all languages).
    """
    docs = read_table(spark, data_dir, "documents")
    filters = fit_languages(docs.filter(fold("doc_id", 5) != 0))
    return identify(docs, filters).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")

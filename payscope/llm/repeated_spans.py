"""Exact removal of repeated spans by a hash-compared suffix sort.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts in a
document with a smaller id.  Sorting every suffix of a corpus would need many
times its size, so only suffixes that can matter are sorted:

1. Documents are stored once as compressed blocks of about a megabyte.
2. Every ``SPAN``-byte string is assigned to an anchor, the smallest hash among
   its ``ANCHOR``-byte substrings.  Equal strings have equal anchors, so strings
   whose anchor occurs once in the corpus are unique.
3. The surroundings of the other anchors meet by anchor.  Where they differ,
   the suffixes that start in them are sorted, a few bytes at a time.
   Neighbours that agree over the span are compared byte by byte before they
   count as equal, and the smallest document of each class keeps the string.
4. The found spans return to their blocks, where they are cut out.

Copies inside a block are settled there, so a passage that many documents
share travels once for each block, not once for each document.  At the edges of
such a passage the surroundings differ in every document; anchors that occur
very often are therefore split into their ``SPAN``-byte strings, which meet by
their own hashes, so that no task receives all surroundings of a common anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.llm.text import _POWERS, mix, slices, span_hashes, text_bytes
from payscope.session import materialize
from payscope.sources.tables import read_table

SPAN = 50
ANCHOR = 24
_CHOICES = SPAN - ANCHOR + 1
_WIDE = SPAN + _CHOICES - 1  # the longest surroundings of an anchor
_PLACE = np.uint64((1 << 28) - 1)
BUCKET_BYTES = 6 << 20
_SORTED_AT_ONCE = 8_000
#: Anchors that occur as often are split into strings, as their surroundings may not fit one sort.
COMMON = _SORTED_AT_ONCE

_RUNS = "block long, starts binary, ends binary"


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all spans: hash, place, and the first and last start of the spans that each stands for."""
    none = np.empty(0, np.int64)
    if len(data) < SPAN:
        return none.astype(np.uint64), none, none, none
    at = np.arange(len(data) - ANCHOR + 1)
    full = span_hashes(data, at, at + ANCHOR)
    low = (full & ~_PLACE) | at.astype(np.uint64)
    width = 1
    while 2 * width <= _CHOICES:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < _CHOICES:
        low = np.minimum(low[: len(low) - (_CHOICES - width)], low[_CHOICES - width :])
    place = (low & _PLACE).astype(np.int64)
    inside = np.ones(len(place) + 1, bool)
    for end in offsets[1:]:  # spans that would cross the end of a document
        inside[max(0, end - SPAN + 1) : end] = False
    inside[-1] = False
    edge = np.r_[True, (place[1:] != place[:-1]) | ~inside[:-2] | ~inside[1:-1], True]
    cuts = np.flatnonzero(edge)
    first, last = cuts[:-1], cuts[1:] - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    return full[place[first]], place[first], first, last


def suffix_order(text: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int = SPAN) -> np.ndarray:
    """Order of the suffixes of ``text`` at ``starts`` by ``group`` and their first ``length`` bytes.

    ``group`` must be sorted.  All suffixes are sorted by a few bytes at once; those that still
    agree with another one go on to the next bytes.  Equal suffixes keep their order.
    """
    words = np.ndarray(len(text), ">u8", np.r_[text, np.zeros(8, np.uint8)], strides=(1,)).astype(np.uint64)
    width = (64 - len(starts).bit_length()) // 8
    place = np.searchsorted(group, group).astype(np.uint64)  # the first place that a suffix may take
    tied = np.arange(len(starts))
    for at in range(0, length, width):
        if not len(tied):
            break
        bits = 8 * min(width, length - at)
        key = place[tied] << np.uint64(bits) | words[np.minimum(starts[tied] + at, len(text) - 1)] >> np.uint64(64 - bits)
        sort = np.argsort(key)
        key, tied = key[sort], tied[sort]
        before = key >> np.uint64(bits)
        slots = np.arange(len(key))
        new_class, new_value = (np.r_[True, x[1:] != x[:-1]] for x in (before, key))
        first_of_class, first_of_value = (np.maximum.accumulate(np.where(x, slots, 0)) for x in (new_class, new_value))
        place[tied] = before + (first_of_value - first_of_class).astype(np.uint64)
        tied = tied[~(new_value & np.r_[new_value[1:], True])]
    return np.argsort(place, kind="stable")


def _rows(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``data[first:first + length]`` of each row, padded with zeros to the widest."""
    across = np.arange(_WIDE)
    padded = np.r_[data, np.zeros(_WIDE, np.uint8)]
    found = np.lib.stride_tricks.sliding_window_view(padded, _WIDE)[first]
    found *= across < length[:, None]
    return found


def _alike(rows: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Class of each row; rows are alike if their keys and, byte by byte, their contents agree."""
    mark = np.zeros(len(rows), np.uint64)
    for column, power in zip(rows.T, _POWERS.upto(_WIDE)[0], strict=True):  # one column at a time takes eight bytes a row, not eight for each of its bytes
        mark += (column.astype(np.uint64) + np.uint64(1)) * power
    mark = mix(mark)
    for key in keys:
        mark = mix(mark + key.astype(np.uint64))
    _, first, of = np.unique(mark, return_index=True, return_inverse=True)
    clash = np.flatnonzero((rows != rows[first[of]]).any(axis=1))
    of[clash] = len(first) + np.arange(len(clash))  # a hash collision: left on its own
    return of


def first_documents(rows: np.ndarray, anchor: np.ndarray, spans: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every span in every row, the smallest document that holds the span.

    ``rows`` are surroundings of anchors, ``spans`` how many spans start in
    each.  Returns the values row after row and where each row's begin.
    """
    at = np.r_[0, np.cumsum(spans)]
    of = _alike(rows, anchor, spans)
    order = np.lexsort((docs, of))
    lead = order[np.r_[True, of[order][1:] != of[order][:-1]]] if len(order) else order
    least = np.zeros(of.max() + 1 if len(of) else 0, docs.dtype)
    least[of[lead]] = docs[lead]
    smallest = np.repeat(least[of], spans)
    # Anchors whose surroundings differ: one row of each kind is compared span by span.
    lead = lead[np.argsort(anchor[lead], kind="stable")]
    kinds = anchor[lead]
    many = np.searchsorted(kinds, kinds, "right") - np.searchsorted(kinds, kinds) > 1
    lead = lead[many]
    kinds = anchor[lead]
    begin = 0
    found: dict[str, list[np.ndarray]] = {"row": [], "doc": []}
    while begin < len(lead):
        end = int(np.searchsorted(kinds, kinds[min(begin + _SORTED_AT_ONCE, len(lead)) - 1], "right"))
        part = lead[begin:end]
        text = np.ascontiguousarray(rows[part]).ravel()
        row = np.repeat(np.arange(len(part)), spans[part])
        starts = row * _WIDE + np.arange(len(row)) - np.repeat(np.r_[0, np.cumsum(spans[part])][:-1], spans[part])
        group = np.searchsorted(np.unique(kinds[begin:end]), kinds[begin:end])[row]
        sort = suffix_order(text, starts, group)
        ordered = starts[sort]
        same = group[sort][1:] == group[sort][:-1]
        for b in range(SPAN):
            same &= text[ordered[1:] + b] == text[ordered[:-1] + b]
        cuts = np.flatnonzero(np.r_[True, ~same])
        owner = least[of[part]][row][sort]
        value = np.empty(len(row), docs.dtype)
        value[sort] = np.repeat(np.minimum.reduceat(owner, cuts), np.diff(np.r_[cuts, len(row)]))
        found["row"].append(part)
        found["doc"].append(value)
        begin = end
    if found["row"]:
        part, value = np.concatenate(found["row"]), np.concatenate(found["doc"])
        where = np.full(len(least), -1)
        where[of[part]] = np.r_[0, np.cumsum(spans[part])][:-1]
        mixed = np.flatnonzero(where[of] >= 0)
        span = np.repeat(at[mixed], spans[mixed]) + np.arange(spans[mixed].sum()) - np.repeat(np.r_[0, np.cumsum(spans[mixed])][:-1], spans[mixed])
        smallest[span] = value[np.repeat(where[of[mixed]] - at[mixed], spans[mixed]) + span]
    return smallest, at


def _settled(text: np.ndarray, anchor: np.ndarray, spans: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows have an equal one in a smaller document of the same block."""
    of = _alike(text, anchor, spans)
    least = np.full(of.max() + 1 if len(of) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, of, doc)
    return doc > least[of]


def split_common(data: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, doc: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """The given rows with the ``common`` ones split into a row for each string, whose anchor is the string's hash.

    Returns anchor, first, last, doc, and which rows a smaller document of the block settles.
    """
    spans = (last - first + 1)[common]
    at = np.repeat(first[common] - np.r_[0, np.cumsum(spans)][:-1], spans) + np.arange(spans.sum())
    own, held = span_hashes(data, at, at + SPAN), np.repeat(doc[common], spans)
    settled = _settled(_rows(data, at, np.full(len(at), SPAN)), own, np.zeros(len(at)), held)
    rest = ~common
    return np.r_[anchor[rest], own], np.r_[first[rest], at], np.r_[last[rest], at], np.r_[doc[rest], held], np.r_[np.zeros(rest.sum(), bool), settled]


def _steps(values: np.ndarray) -> bytes:
    """Each value's difference from the one before, which compresses well where values rise slowly."""
    return np.diff(values.astype("<i8"), prepend=0).tobytes()


def _stored(docs: DataFrame, others: list[str]) -> DataFrame:
    """Documents in compressed blocks: ``block``, their ids, where each text ends, the bytes, and the ``others`` of their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["doc_id"])
            rest = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["rest"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), ids, pa.array([offsets.astype("<i8").tobytes()]), pa.array([squeeze.compress(data.tobytes())]), rest], ["block", "ids", "offsets", "data", "rest"]
            )
            block += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*others).alias("rest"))
    kind = rows.schema["rest"].dataType.simpleString()
    return materialize(rows.mapInArrow(run, f"block long, ids array<long>, offsets binary, data binary, rest array<{kind}>"))


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets and document ids of a stored block; a null id sorts after all others."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8)
    return data, np.frombuffer(row["offsets"], "<i8"), np.array([2**63 - 1 if i is None else i for i in row["ids"]], np.int64)


def repeated_runs(blocks: DataFrame, buckets: int) -> DataFrame:
    """Spans to remove, as places in their block: ``block``, ``starts``, ``ends`` (packed integers)."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, offsets, _ = _opened(row)
                own, count = np.unique(anchors(data, offsets)[0], return_counts=True)
                # Five bytes of the anchor and two for how often it occurs.
                listed = np.c_[own.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:], np.minimum(count, 2**16 - 1).astype("<u2").view(np.uint8).reshape(-1, 2)]
                bucket = own % np.uint64(buckets)
                packed = [listed[bucket == b].tobytes() for b in range(buckets)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array([row["block"]] * buckets), pa.array(packed, pa.binary())], ["bucket", "block", "own"])

    def find_shared(table: pa.Table) -> pa.Table:
        own = table["own"].to_pylist()
        sizes = np.array([len(x) // 7 for x in own])
        wide = np.zeros((sizes.sum(), 8), np.uint8)
        rows = np.frombuffer(b"".join(own), np.uint8).reshape(-1, 7)
        wide[:, :5] = rows[:, :5]
        _, of, count = np.unique(wide.view("<u8").ravel(), return_inverse=True, return_counts=True)
        often = np.bincount(of, np.ascontiguousarray(rows[:, 5:]).view("<u2").ravel())
        at = np.r_[0, np.cumsum(sizes)]
        flags, common = ([np.packbits(x[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)] for x in (count[of] > 1, often[of] >= COMMON))
        return pa.table({"block": table["block"], "bucket": table["bucket"], "flags": pa.array(flags, pa.binary()), "common": pa.array(common, pa.binary())})

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for row in batch.select(["block", "ids", "offsets", "data", "flags"]).to_pylist():
                data, offsets, ids = _opened(row)
                anchor, _, first, last = anchors(data, offsets)
                own, count = np.unique(anchor, return_counts=True)
                bucket = own % np.uint64(buckets)
                shared, common = count > 1, np.zeros(len(own), bool)
                for flags in row["flags"] or []:
                    at = np.flatnonzero(bucket == flags["bucket"])
                    shared[at] |= np.unpackbits(np.frombuffer(flags["flags"], np.uint8), count=len(at)).astype(bool)
                    common[at] = np.unpackbits(np.frombuffer(flags["common"], np.uint8), count=len(at))
                kind = np.searchsorted(own, anchor)
                keep = shared[kind]
                anchor, first, last, common = anchor[keep], first[keep], last[keep], common[kind[keep]]
                if not len(anchor):
                    continue
                doc = ids[np.searchsorted(offsets, first, "right") - 1]
                settled = _settled(_rows(data, first, last - first + SPAN), anchor, last - first, doc)
                gone = [(first[settled], last[settled])]
                anchor, first, last, doc, settled = split_common(data, *(x[~settled] for x in (anchor, first, last, doc, common)))
                gone.append((first[settled], last[settled]))
                text = _rows(data, first, last - first + SPAN)
                out = [(-1 - int(row["block"]) % buckets, b"", *(np.concatenate(x) for x in zip(*gone, strict=True)), doc[:0], text[:0])]
                to = (anchor % np.uint64(buckets)).astype(np.int64)
                for b in np.unique(to[~settled]):
                    at = np.flatnonzero((to == b) & ~settled)
                    out.append((int(b), anchor[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes(), first[at], last[at], doc[at], text[at]))
                yield pa.RecordBatch.from_pylist(
                    [{"bucket": b, "block": row["block"], "anchor": a, "text": squeeze.compress(t.tobytes())} | {n: squeeze.compress(_steps(x)) for n, x in (("first", f), ("last", e - f), ("doc", d))} for b, a, f, e, d, t in out],
                    _PLACES,
                )

    def settle(table: pa.Table) -> pa.Table:
        opened = zstandard.ZstdDecompressor()
        rows = [r | {n: np.cumsum(np.frombuffer(opened.decompress(r[n]), "<i8")) for n in ("first", "last", "doc")} for r in table.to_pylist()]
        done = [r for r in rows if r["bucket"] < 0]
        rest = [r for r in rows if r["bucket"] >= 0]
        out = [(r["block"], r["first"].astype("<i4"), (r["first"] + r["last"] + SPAN).astype("<i4")) for r in done]
        if rest:
            first, last, doc = (np.concatenate([r[name] for r in rest]) for name in ("first", "last", "doc"))
            anchor = np.zeros((len(first), 8), np.uint8)
            anchor[:, :5] = np.frombuffer(b"".join(r["anchor"] for r in rest), np.uint8).reshape(-1, 5)
            anchor = anchor.view("<u8").ravel()
            text = np.frombuffer(b"".join(opened.decompress(r["text"]) for r in rest), np.uint8).reshape(-1, _WIDE)
            spans = last + 1
            smallest, at = first_documents(text, anchor, spans, doc)
            gone = smallest < np.repeat(doc, spans)
            place = np.repeat(first - at[:-1], spans) + np.arange(at[-1])
            block = np.repeat(np.repeat(np.arange(len(rest)), [len(r["doc"]) for r in rest]), spans)[gone]
            place = place[gone]
            edge = np.flatnonzero(np.r_[True, (place[1:] != place[:-1] + 1) | (block[1:] != block[:-1])]) if len(place) else np.empty(0, np.int64)
            start, end, block = place[edge], place[np.r_[edge[1:], len(place)] - 1] + SPAN if len(place) else edge, block[edge]
            cuts = np.searchsorted(block, np.arange(len(rest) + 1))
            out += [(r["block"], start[a:b].astype("<i4"), end[a:b].astype("<i4")) for r, a, b in zip(rest, cuts[:-1], cuts[1:], strict=True)]
        return pa.table({"block": pa.array([b for b, _, _ in out], pa.int64()), "starts": pa.array([s.tobytes() for _, s, _ in out], pa.binary()), "ends": pa.array([e.astype("<i4").tobytes() for _, _, e in out], pa.binary())})

    listed = blocks.drop("rest").mapInArrow(list_anchors, "bucket long, block long, own binary")
    flags = listed.groupBy("bucket").applyInArrow(find_shared, "block long, bucket long, flags binary, common binary")
    by_block = flags.groupBy("block").agg(F.collect_list(F.struct("bucket", "flags", "common")).alias("flags"))
    # With all columns, so that the blocks are shuffled once for this join and the one that cuts the texts.
    around = blocks.join(by_block, "block", "left").mapInArrow(surroundings, "bucket long, block long, anchor binary, first binary, last binary, doc binary, text binary")
    return around.groupBy("bucket").applyInArrow(settle, _RUNS)


_PLACES = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), *((n, pa.binary()) for n in ("anchor", "first", "last", "doc", "text"))])


def _with_runs(blocks: DataFrame) -> DataFrame:
    """Stored blocks with the ``runs`` to remove from each."""
    width = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = blocks.agg(F.sum(F.length("data"))).first()[0] or 0
    runs = repeated_runs(blocks, max(width, stored * 3 // BUCKET_BYTES))
    by_block = runs.groupBy("block").agg(F.collect_list(F.struct("starts", "ends")).alias("runs"))
    return blocks.join(by_block, "block", "left")


def _texts(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of each document of a block, and which of them go."""
    data, offsets, _ = _opened(row)
    change = np.zeros(len(data) + 1, np.int32)
    for run in row["runs"] or []:
        np.add.at(change, np.frombuffer(run["starts"], "<i4"), 1)
        np.add.at(change, np.frombuffer(run["ends"], "<i4"), -1)
    gone = np.cumsum(change[:-1]) > 0
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield data[a:b], gone[a:b]


def count_repeats(docs: DataFrame) -> DataFrame:
    """What goes from every document because a document with a smaller id holds it.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256.  A null text is empty.  Rows with a null id come last in the
    order of documents; rows that share an id never remove each other's strings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out = [
                    {"doc_id": doc, "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), "kept_sha256": hashlib.sha256(text[~gone].tobytes()).hexdigest()}
                    for doc, (text, gone) in zip(row["ids"], _texts(row), strict=True)
                ]
                yield pa.RecordBatch.from_pylist(out, names)

    names = pa.schema([*((n, pa.int64()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")), ("kept_sha256", pa.string())])
    return _with_runs(_stored(docs, ["doc_id"])).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their columns, without the strings that earlier documents hold.

    ``n_chars``, if there is one, is counted anew.  What is left of a character
    that was cut in two goes as well.  A null text becomes empty.
    """
    others = [c for c in docs.columns if c != "text"]

    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.select(["ids", "offsets", "data", "runs"]).to_pylist()):
                texts = pa.array([text[~gone].tobytes().decode(errors="ignore") for text, gone in _texts(row)], pa.string())
                rest = batch["rest"].slice(k, 1).flatten()
                yield pa.RecordBatch.from_arrays([texts if c == "text" else rest.field(others.index(c)) for c in names], names)

    cut = _with_runs(_stored(docs, others)).mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of earlier documents are removed."""
    return count_repeats(read_table(spark, data_dir, "documents"))

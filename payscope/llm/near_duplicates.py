"""Near-duplicate documents by order MinHash, verified by banded alignment.

A document is the sequence of its five-word shingles; a shingle that repeats
is told apart by its occurrence number.  Each of ``SKETCHES`` random orders
picks the ``PICKED`` smallest of them and keeps these in text order, so two
documents agree on a sketch only if they share the shingles and their order.

Exact copies are reduced to one document first.  Documents that share a sketch
are then compared with the most central member of that bucket, the one whose
sketches the most documents share, which joins most groups at one comparison
per member.  Two members of a bucket can be alike without being like its
centre, so afterwards every pair that shares a sketch and is still in two groups
is looked at: large buckets are cut into tiles for that, which hold the shingles of
their members.  A pair is aligned there unless fingerprints of all its shingles show
that it differs too much, or other links have joined its groups in the meantime.
A link needs a similarity of at least 0.8: shingles matched by an alignment within
a diagonal band, over all shingles of the two texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.text import grams, mix, slices, text_bytes, words
from payscope.session import materialize, short_lived_shuffles
from payscope.sources.tables import read_table

SHINGLE = 5
SKETCHES = 16
PICKED = 3
SIMILARITY = 0.8
#: Bytes of a fingerprint.  The share of them that agree strays from the true similarity by 0.018 at most (one standard deviation).
PRINT = 512
#: Four standard deviations below the similarity that a link needs.
_MAYBE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / PRINT) ** 0.5
#: Larger buckets are looked at in tiles, pairs of parts whose members have about this many shingles.
_TILE = 1 << 19
_ODD = (np.random.default_rng(11).integers(0, 2**63, SKETCHES, np.uint64) << np.uint64(1)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the occurrence-labelled shingles of all documents, and where each document's start.

    A text of one to four words is a single shingle; one without words has none.
    """
    single, first = words(data, offsets)
    count = np.diff(first)
    short = (count > 0) & (count < SHINGLE)
    sizes = np.where(short, 1, np.maximum(0, count - SHINGLE + 1))
    at = np.r_[0, np.cumsum(sizes)]
    index = np.repeat(first[:-1] - at[:-1], sizes) + np.arange(at[-1])
    padded = np.r_[single, np.zeros(SHINGLE, np.uint64)]
    found = grams(padded, SHINGLE)[index]
    for doc in np.flatnonzero(short):
        a, b = first[doc], first[doc + 1]
        found[at[doc]] = grams(single[a:b], b - a)[0] + np.uint64(b - a)
    owner = np.repeat(np.arange(len(count)), sizes)
    order = np.lexsort((found, owner))  # stable: equal shingles stay in text order
    sorted_, of = found[order], owner[order]
    fresh = np.r_[True, (sorted_[1:] != sorted_[:-1]) | (of[1:] != of[:-1])] if len(order) else np.empty(0, bool)
    start = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0)) if len(order) else np.empty(0, np.int64)
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - start
    return mix(found + occurrence * np.uint64(0xD6E8FEB86659FD93)), at


def sketches(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Order-MinHash keys, a row for each document that has shingles (``at`` must not hold an empty one)."""
    sizes = np.diff(at)
    keys = np.zeros((len(sizes), SKETCHES), np.uint64)
    for s in range(SKETCHES):
        rank = hashes * _ODD[s]
        places = np.full((len(sizes), PICKED), np.iinfo(np.int64).max)
        for k in range(PICKED):
            least = np.minimum.reduceat(rank, at[:-1])
            where = np.flatnonzero(rank == np.repeat(least, sizes))
            doc = np.searchsorted(at, where, "right") - 1
            alive = least[doc] != np.uint64(2**64 - 1)  # nothing left to pick in shorter texts
            places[doc[alive], k] = where[alive]
            rank[where] = np.uint64(2**64 - 1)
        places.sort(axis=1)
        key = np.full(len(sizes), s + 1, np.uint64)
        for k in range(PICKED):
            there = places[:, k] < len(hashes)
            key = mix(key * np.uint64(31) + np.where(there, hashes[np.where(there, places[:, k], 0)], 0))
        keys[:, s] = key
    return keys


def fingerprints(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of ``PRINT`` bytes for each document: a code of the least shingle in each cell, 0 for an empty cell."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    nothing = np.uint64(2**64 - 1)
    least = np.full((len(at) - 1) * PRINT, nothing)
    np.minimum.at(least, owner * PRINT + (hashes % np.uint64(PRINT)).astype(np.int64), hashes)
    return np.where(least == nothing, 0, (least >> np.uint64(20)) % np.uint64(255) + np.uint64(1)).astype(np.uint8).reshape(-1, PRINT)


def alignment(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sequences of distinct hashes: matches in common order over all their elements.

    Matches far from the diagonal are left out: an alignment that reaches the
    required similarity cannot shift by more than its unmatched elements.
    """
    total = len(a) + len(b)
    if not total:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = total - 2 * SIMILARITY * total / (1 + SIMILARITY)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    if len(i) < SIMILARITY * (total - len(i)):
        return len(i) / (total - len(i)) if len(i) < total else 1.0
    j = j[np.argsort(i)]
    if np.all(j[1:] > j[:-1]):
        matched = len(j)
    else:  # longest increasing run of matches
        tails: list[int] = []
        for x in j.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        matched = len(tails)
    return matched / (total - matched)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``same`` (digest of the text), ``keys`` (sketches), ``size`` (shingles) and ``print`` of documents with an id and a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            hashes, at = shingles(data, offsets)
            full = np.flatnonzero(np.diff(at))
            if not len(full):
                continue
            at = np.r_[at[full], at[-1]]
            keys = sketches(hashes, at)
            prints = [p.tobytes() for p in fingerprints(hashes, at)]
            raw = data.tobytes()
            same = [blake2b(raw[offsets[k] : offsets[k + 1]], digest_size=16).digest() for k in full]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * SKETCHES), pa.array(keys.ravel().view(np.int64)))
            columns = [batch["doc_id"].take(pa.array(full)), pa.array(same, pa.binary()), lists, pa.array(np.diff(at)), pa.array(prints, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "same", "keys", "size", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull()).mapInArrow(run, f"doc_id {kind}, same binary, keys array<long>, size long, print binary")


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The given pairs (``a``, ``b`` and any other columns) with ``good``: whether their texts are similar enough."""
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            for part in slices([batch], "text_b"):
                (x, at), (y, to) = (shingles(*text_bytes(part[c])) for c in ("text_a", "text_b"))
                good = [alignment(x[at[k] : at[k + 1]], y[to[k] : to[k + 1]]) >= SIMILARITY for k in range(part.num_rows)]
                yield part.select(names).append_column("good", pa.array(good, pa.bool_()))

    names = pairs.columns
    return both.select(*names, "text_a", "text_b").mapInArrow(run, pairs.withColumn("good", F.lit(True)).schema)


def centre_pairs(members: DataFrame) -> DataFrame:
    """Each document ``a`` with the centres ``b`` of its buckets; ``members`` holds ``key``, ``a`` and its ``weight``."""
    centres = members.groupBy("key").agg(F.max(F.struct("weight", (-F.col("a")).alias("low"))).alias("top"))
    own = members.join(centres.select("key", (-F.col("top.low")).alias("b")), "key")
    # Gathered by document, so that the texts can be joined without another shuffle of the pairs.
    return own.groupBy("a").agg(F.collect_set("b").alias("found")).select("a", F.explode("found").alias("b")).filter("a <> b")


def sequences(texts: DataFrame) -> DataFrame:
    """Each ``doc_id`` as ``a`` with ``shingles``, the hashes of its text in order as 8-byte integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, at = shingles(*text_bytes(batch["text"]))
            packed = [hashes[x:y].tobytes() for x, y in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["a", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(run, f"a {texts.schema['doc_id'].dataType.simpleString()}, shingles binary")


def bucket_tiles(members: DataFrame, room: int) -> DataFrame:
    """Where the members of buckets that span several groups meet: ``a``, ``key``, ``own``, ``low``, ``high``.

    ``members`` holds ``key``, ``a``, its group ``part`` and its ``size``.  A
    bucket whose sizes exceed ``room`` is cut into parts, and each tile
    holds two of them.  Members of its largest group need not meet each other,
    so they are only dealt against the parts of all the others: one straggler
    beside a million members adds a row for each part, not a copy of the bucket.
    """
    of_group = members.groupBy("key", "part").agg(F.sum("size").alias("held"))
    buckets = of_group.groupBy("key").agg(F.sum("held").alias("held"), F.max(F.struct("held", "part")).alias("top"), F.count("*").alias("groups")).filter("groups > 1")
    # A small bucket is a single tile.
    cuts = buckets.select(
        "key", F.col("top.part").alias("home"), F.expr(f"IF(held <= {room}, 0, ceil(top.held / {room}))").alias("inner"),
        F.expr(f"IF(held <= {room}, 1, ceil((held - top.held) / {room}))").alias("outer"),
    )
    dealt = members.join(cuts, "key").withColumn("inside", F.expr("inner > 0 AND part = home")).withColumn(
        "own", F.expr("IF(inside, pmod(xxhash64(a), inner), inner + pmod(xxhash64(a), outer))")
    )
    tile = F.expr("transform(sequence(IF(inside, inner, 0), inner + outer - 1), c -> struct(least(c, own) AS low, greatest(c, own) AS high))")
    return dealt.select("a", "key", "own", "size", F.explode(tile).alias("tile")).select("a", "key", "own", "size", "tile.*")


def open_links(texts: DataFrame, groups: DataFrame, aside: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the given groups where documents of two groups share a sketch and are alike.

    A tile compares the shingles of its members itself and skips pairs that an
    earlier link of the tile has joined, so it returns fewer links than it has members.
    """
    placed = texts.join(groups, "doc_id", "left").select(F.col("doc_id").alias("a"), F.coalesce("group_id", "doc_id").alias("part"), "keys", "size", "print")
    # Short texts count for their fingerprint too, which bounds the pairs of a tile.
    members = placed.select("a", "part", (F.col("size") + PRINT).alias("size"), F.explode("keys").alias("key"))
    tiles = materialize(bucket_tiles(members, _TILE))
    lots = (tiles.agg(F.sum("size")).first()[0] or 0) // _TILE + 1
    members = placed.join(sequences(aside.join(tiles.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")), "a")

    def run(table: pa.Table) -> pa.Table:
        key, low, high, own, part, size = (table[c].to_numpy() for c in ("key", "low", "high", "own", "part", "size"))
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
        prints = np.frombuffer(b"".join(table["print"].to_pylist()), np.uint8).reshape(-1, PRINT)
        text = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        group = np.unique(part, return_inverse=True)[1]
        order = np.lexsort((own, high, low, key))
        tile = np.stack([key, low, high])[:, order]
        cuts = np.flatnonzero(np.r_[True, (tile[:, 1:] != tile[:, :-1]).any(axis=0), True])
        found = []
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            rows = order[begin:end]
            first = np.count_nonzero(own[rows] == low[rows[0]]) if low[rows[0]] < high[rows[0]] else 0
            for k in range(first or len(rows)):
                x, others = rows[k], rows[first or k + 1 :]
                y = others[(group[others] != group[x]) & (np.minimum(size[others], size[x]) >= SIMILARITY * np.maximum(size[others], size[x]))]
                # A pair that shares several sketches is looked at in the bucket of the first.
                y = y[keys[x][np.argmax(keys[y] == keys[x], axis=1)] == key[x]]
                agree = np.count_nonzero((prints[y] == prints[x]) & (prints[x] > 0), axis=1) / np.count_nonzero(prints[y] | prints[x], axis=1)
                y = y[np.argsort(-agree, kind="stable")][: np.count_nonzero(agree >= _MAYBE)]
                while len(y):
                    if alignment(text[x], text[y[0]]) >= SIMILARITY:
                        found.append((x, y[0]))
                        group[group == group[y[0]]] = group[x]
                        y = y[group[y] != group[x]]
                    else:
                        y = y[1:]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": table["a"].take(pa.array(a)), "b": table["a"].take(pa.array(b))})

    kind = texts.schema["doc_id"].dataType.simpleString()
    lot = F.expr(f"pmod(xxhash64(key, low, high), {lots})").alias("lot")
    return tiles.select("a", "key", "own", "low", "high", lot).join(members, "a").groupBy("lot").applyInArrow(run, f"a {kind}, b {kind}")


def components(links: DataFrame) -> DataFrame:
    """Connected components: ``doc_id`` and ``group_id``, the smallest id of its component, for every linked document.

    Each round takes the smallest label among a document's neighbours and then
    the label of that label, so the number of rounds grows with the logarithm
    of a component's width.
    """
    ends = links.select("a", "b").union(links.select("b", "a"))
    # Every document is its own neighbour too, so that its label takes part.
    both = materialize(ends.union(ends.select("a", F.col("a").alias("b"))).distinct())
    labels = both.groupBy("a").agg(F.min("b").alias("group_id")).withColumnRenamed("a", "doc_id")
    while True:
        near = both.join(labels, F.col("b") == F.col("doc_id")).groupBy("a").agg(
            F.min("group_id").alias("low"), F.max(F.when(F.col("a") == F.col("b"), F.col("group_id"))).alias("old")
        )
        of = labels.select(F.col("doc_id").alias("low"), F.col("group_id").alias("next"))
        new = materialize(near.join(of, "low").select(F.col("a").alias("doc_id"), "old", F.least("low", "next").alias("group_id")))
        labels = new.select("doc_id", "group_id")
        if new.filter("old <> group_id").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id`` and ``group_id``, the smallest id in its group.

    A document without copies is its own group, and so is one without any word:
    it has nothing to compare.  Rows with a null id have no group.
    """
    with short_lived_shuffles(docs.sparkSession):
        found = materialize(signatures(docs))
        texts = found.groupBy("same").agg(F.min(F.struct("doc_id", "keys", "size", "print")).alias("first")).select("same", "first.*")
        keyed = texts.select(F.col("doc_id").alias("a"), F.explode("keys").alias("key"))
        shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
        met = keyed.join(shared, "key")
        members = materialize(met.join(met.groupBy("a").agg(F.sum("n").alias("weight")), "a").select("a", "key", "weight"))
        # The texts of documents that share a sketch are set aside once, for both comparisons.
        ids = members.select(F.col("a").alias("doc_id")).distinct()
        aside = materialize(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"))
        central = materialize(compared(centre_pairs(members), aside).filter("good").select("a", "b"))
        joining = materialize(open_links(texts.join(ids, "doc_id", "left_semi"), components(central), aside))
        groups = components(central.union(joining))
    first = texts.select("same", F.col("doc_id").alias("first"))
    members = found.select("doc_id", "same").join(first, "same").join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
    grouped = members.select("doc_id", F.coalesce("group_id", "first").alias("group_id")).distinct()
    return docs.select("doc_id").join(grouped, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns."""
    copies = near_duplicate_groups(docs).filter("doc_id <> group_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)

"""Packing documents into fixed-length training sequences with their lexical neighbours.

Documents are tokenised once.  A range partitioning by each document's most
telling tokens deals documents about the same matter into the same shard, and
every shard builds a BM25 inverted index over its own documents, with token
frequencies counted over the whole corpus.  A seed document asks the index for
its best unused neighbours, which fill the window one after the other; what is
left of the last one starts the next window.  Every token lands in exactly one
piece, and only a shard's last window can fall short of the full length.  It is
cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.text import LOWER, slices, text_bytes
from payscope.session import materialize
from payscope.sources.tables import read_table

WINDOW = 2048
END_TOKEN = 1
#: A task indexes this many tokens at once; larger partitions are indexed in several shards.
SHARD_TOKENS = 2_000_000
QUERY_TOKENS = 16
K1, B = 1.2, 0.75
_CACHED_WORDS = 200_000


class WordTokenizer:
    """Token ids of texts through a cache of words, as packed 32-bit little-endian integers.

    For byte-pair vocabularies that lower-case text, drop white space, split
    letters from punctuation and mark the end of a word in its last token.  New
    words made of joining letters only are encoded many at a time and told apart by that
    mark; the others one by one.  Some letters do not join their word, as they
    turn into a letter and an accent; the tokenizer itself is asked about each.

    The cache is two Arrow columns, which take a tenth of the memory of a dictionary.
    Once it is full, the words used since it was last full are kept.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.ends = np.zeros(self.model.get_vocab_size(), bool)
        self.ends[[i for word, i in self.model.get_vocab().items() if word.endswith("</w>")]] = True
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        self.used = np.zeros(0, bool)
        self.seen: set[str] = set()
        self.joins: set[str] = set()

    def _each(self, texts: list[str]) -> pa.Array:
        return pa.array([np.array(got.ids, "<u4").tobytes() for got in self.model.encode_batch_fast(texts, add_special_tokens=False)], pa.large_binary())

    def _add(self, words: pa.Array, ids: pa.Array) -> None:
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays([self.ids, ids])
        self.used = np.r_[self.used, np.zeros(len(words), bool)]

    def _joining(self, texts: list[str]) -> list[bool]:
        """Whether each text is made of letters that stay one word with their neighbours."""
        letters = set().union(*(t for t in texts if not t.isascii())).difference(self.seen)
        between = self.model.encode_batch_fast([f"a{c}a" for c in letters], add_special_tokens=False)
        self.seen |= letters
        self.joins.update(c for c, got in zip(letters, between, strict=True) if c.isalpha() and self.ends[got.ids].sum() == 1)
        return [t.isalpha() and (t.isascii() or self.joins.issuperset(t)) for t in texts]

    def _learn(self, words: pa.Array, marked: pa.Array, stems: pa.Array, known_stems: pa.Array) -> None:
        """Add words that the cache lacks.

        ``stems`` are the ``marked`` ones without their mark, and ``known_stems`` the places of those in the cache.
        """
        known = len(self.words)
        whole, words = words.filter(pc.invert(marked)), words.filter(marked)
        fresh = pa.concat_arrays([whole, stems.filter(known_stems.is_null())]).unique()
        lettered = pc.ascii_is_alpha(fresh).to_numpy(zero_copy_only=False).copy()
        lettered[~lettered] = self._joining(fresh.filter(pa.array(~lettered)).to_pylist())
        plain, others = fresh.filter(pa.array(lettered)), fresh.filter(pa.array(~lettered))
        if len(plain):
            ids = np.array(self.model.encode_batch_fast([" ".join(plain.to_pylist())], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.r_[0, 4 * np.flatnonzero(self.ends[ids]) + 4]
            if len(cuts) != len(plain) + 1:
                raise ValueError("the tokenizer does not end every word with a token of its own kind")
            self._add(plain, pa.Array.from_buffers(pa.large_binary(), len(plain), [None, pa.py_buffer(cuts), pa.py_buffer(ids)]))
        self._add(others, self._each(others.to_pylist()))
        # A mark after a joining letter is a token of its own; after anything else it may join it.
        last = pc.utf8_slice_codeunits(stems, -1)
        joined = pc.or_(pc.ascii_is_alpha(last), pc.is_in(last, value_set=pa.array(list(self.joins), pa.large_string())))
        of_stems = self.ids.take(self._with_late(known_stems, stems, known).filter(joined))
        comma, stop = self._each([",", "."])
        marks = pc.if_else(pc.ends_with(words.filter(joined), ","), comma, stop)
        self._add(words.filter(joined), pc.binary_join_element_wise(of_stems, marks, pa.scalar(b"", pa.large_binary())))
        rest = words.filter(pc.invert(joined))
        self._add(rest, self._each(rest.to_pylist()))

    def _with_late(self, places: pa.Array, words: pa.Array, known: int) -> pa.Array:
        """Places of ``words`` in the cache, of which those that are null yet lie behind the first ``known``."""
        late = pc.index_in(words.filter(places.is_null()), value_set=self.words[known:])
        return pc.replace_with_mask(places, places.is_null(), pc.add(late, pa.scalar(known, pa.int32())))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where each text's begin (and the last one's end); a null has none."""
        data, offsets = text_bytes(texts)
        lower = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data])])
        split = pc.ascii_split_whitespace(lower)
        coded = split.flatten().dictionary_encode()
        if np.count_nonzero(self.used) > _CACHED_WORDS:
            kept = pa.array(self.used)
            self.words, self.ids = self.words.filter(kept), self.ids.filter(kept)
            self.used = np.zeros(len(self.words), bool)
        words = coded.dictionary
        marked = pc.and_(pc.or_(pc.ends_with(words, ","), pc.ends_with(words, ".")), pc.greater(pc.binary_length(words), 1))
        stems = pc.utf8_slice_codeunits(words.filter(marked), 0, -1)
        found = pc.index_in(pa.concat_arrays([words, stems]), value_set=self.words)
        place, of_stems = found[: len(words)], found[len(words) :]
        if place.null_count:
            known, new = len(self.words), place.is_null()
            new_stems = new.filter(marked)
            self._learn(words.filter(new), marked.filter(new), stems.filter(new_stems), of_stems.filter(new_stems))
            place = self._with_late(place, words, known)
        self.used[place.to_numpy()] = True
        ids = self.ids.take(place).take(coded.indices)
        _, at, packed = ids.buffers()
        # The ids of a text's words lie one after the other, so its own begin where those of its first word do.
        begin = np.frombuffer(at, np.int64)[split.offsets.to_numpy()] // 4 if len(ids) else np.zeros(len(texts) + 1, np.int64)
        return np.frombuffer(packed or b"", "<u4")[: begin[-1]], begin

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        ids, begin = self.encode(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, and one cache of words, for each Python worker."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: packed token ids, the end token last.

    Ids take two bytes each if the vocabulary allows, else four.  A null text
    has only the end token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        for part in slices(batches, limit=4 << 20):
            ids, begin = encode(part["text"])
            ids = np.insert(ids.astype(dtype), begin[1:], END_TOKEN)
            begin = ((begin + np.arange(len(begin))) * ids.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(begin), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part["doc_id"], packed], ["doc_id", "ids"])

    dtype = "<u2" if vocabulary(tokenizer) <= 1 << 16 else "<u4"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def vocabulary(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).get_vocab_size()


def rarity(tokens: DataFrame, size: int, dtype: str) -> np.ndarray:
    """BM25's inverse document frequency of every token id, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                seen[np.unique(np.frombuffer(ids, dtype))] += 1
                seen[size] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["token", "n"])

    counts = np.zeros(size + 1)
    # One row per token of the vocabulary, however large the corpus.
    for row in tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row.token] = row.n
    docs, seen = counts[-1], counts[:-1]
    return np.log1p((docs - seen + 0.5) / (seen + 0.5)).astype(np.float32)


class Shard:
    """BM25 inverted index over some documents, and which of them are still unused."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray) -> None:
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs), dtype=np.uint64), lengths)
        pairs, tf = np.unique(owner << np.uint64(32) | np.concatenate(docs).astype(np.uint64), return_counts=True)
        doc, token = (pairs >> np.uint64(32)).astype(np.int32), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        weight = idf[token] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[doc] / lengths.mean()))
        self.first = np.searchsorted(doc, np.arange(len(docs) + 1))
        self.tokens, self.weights = token, weight.astype(np.float32)
        order = np.argsort(token, kind="stable")
        self.posting_docs, self.posting_weights = doc[order], self.weights[order]
        self.posting_first = np.searchsorted(token[order], np.arange(len(idf) + 1))
        self.unused = np.ones(len(docs), bool)
        self.next = 0

    def take(self, doc: int) -> int:
        self.unused[doc] = False
        return doc

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents, best match of the seed first and equal ones in order; then the others in order."""
        a, b = self.first[seed], self.first[seed + 1]
        telling = self.tokens[a:b][np.argsort(-self.weights[a:b], kind="stable")[:QUERY_TOKENS]]
        score = np.zeros(len(self.unused), np.float32)
        for t in telling:
            at = slice(self.posting_first[t], self.posting_first[t + 1])
            score[self.posting_docs[at]] += self.posting_weights[at]
        score[~self.unused] = 0
        found = np.flatnonzero(score)
        page = 16
        while len(found):
            # Documents as good as the last of the page belong to it too, so that no tie crosses its end.
            least = np.partition(score[found], -min(page, len(found)))[-min(page, len(found))]
            best = score[found] >= least
            for doc in found[best][np.argsort(-score[found[best]], kind="stable")]:
                if self.unused[doc]:
                    yield self.take(int(doc))
            found, page = found[~best], 2 * page
        while self.next < len(self.unused):
            if self.unused[self.next]:
                yield self.take(self.next)
            self.next += 1


def fill(docs: list[np.ndarray], idf: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    All sequences have ``window`` tokens but the last ones, which are powers of two.
    """
    shard = Shard(docs, idf)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = room_used = 0
    left = sum(len(d) for d in docs)
    size = window
    seed, candidates = None, iter(())
    while left:
        if seed is None:
            doc = next(shard.neighbours(doc) if pieces else iter([shard.take(0)]))
        else:
            doc = next(candidates)
        start = 0
        while start < len(docs[doc]):
            if not room_used:
                size = window if left >= window else 1 << (left.bit_length() - 1)
                seed = None
            length = min(size - room_used, len(docs[doc]) - start)
            pieces.append((doc, start, length, sequence, room_used))
            start, room_used, left = start + length, room_used + length, left - length
            if room_used == size:
                sequence, room_used = sequence + 1, 0
        if room_used and seed is None:  # this document opened the window: its neighbours fill it
            seed, candidates = doc, shard.neighbours(doc)
        elif not room_used:
            seed = None
    return pieces


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit integers),
    doc_tokens, sequence_id, offset, and with ``with_ids`` the ids themselves.
    A null or empty text still has its end token.  An empty table gives no row.
    """
    size = vocabulary(tokenizer)
    dtype = "<u2" if size <= 1 << 16 else "<u4"
    tokens = materialize(tokenize(docs, tokenizer))
    idf = rarity(tokens, size, dtype)
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for ids in batch["ids"].to_pylist():
                token, tf = np.unique(np.frombuffer(ids, dtype), return_counts=True)
                weight = shared.value[token] * tf / (tf + K1)
                top = token[np.argsort(-weight, kind="stable")[:2]].astype(np.int64)
                keys.append(int(top[0]) << 32 | int(top[-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["doc_id", "ids", "topic"])

    total = tokens.agg(F.sum(F.length("ids"))).first()[0] or 0
    parts = max(1, round(total / np.dtype(dtype).itemsize / SHARD_TOKENS))
    kind = tokens.schema["doc_id"].dataType.simpleString()
    keyed = tokens.mapInArrow(topics, f"doc_id {kind}, ids binary, topic long")
    dealt = keyed.repartitionByRange(parts, "topic", "doc_id").sortWithinPartitions("topic", "doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        names: list = []
        texts: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, names, texts, held
            pieces = fill(texts, shared.value, window)
            cut = [texts[d][s : s + n].astype("<u4") for d, s, n, _, _ in pieces]
            doc, start, length, at, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
            columns = [
                pa.array([names[d] for d in doc], doc_type), pa.array(start), pa.array(length), pa.array([zlib.crc32(c) for c in cut], pa.int64()),
                pa.array(np.array([len(t) for t in texts])[doc]), pa.array(at + sequence), pa.array(offset),
            ]
            if with_ids:
                columns.append(pa.array([c.astype(np.int32) for c in cut], pa.list_(pa.int32())))
            sequence += int(at[-1]) + 1
            names, texts, held = [], [], 0
            return pa.RecordBatch.from_arrays(columns, fields)

        doc_type = None
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for name, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                names.append(name)
                texts.append(np.frombuffer(ids, dtype))
                held += len(texts[-1])
                if held >= 2 * SHARD_TOKENS:
                    yield flush()
        if names:
            yield flush()

    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    fields = [x.split()[0] for x in schema.split(", ")]
    return dealt.select("doc_id", "ids").mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack(read_table(spark, data_dir, "documents"), default_tokenizer())


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The given documents as packed sequences, with the token ids of each piece."""
    return pack(docs, default_tokenizer(), with_ids=True)

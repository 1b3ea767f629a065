"""Training-text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payscope.llm import decontamination, html, language, near_duplicates, packing, quality, repeated_spans, toxicity, vector_search, warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    shared = sentence(rng, 30)
    texts += [texts[3], texts[3], texts[7] + " extra words", f"{sentence(rng, 20)} {shared}", f"{shared} {sentence(rng, 9)}", None, "", "   ", "é ü 漢字", "x" * 40_000, "Ab, c! " * 30]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_repeated_spans_match_brute_force(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    first: dict[bytes, int] = {}
    for d, t in sorted(texts.items()):
        for i in range(len(t) - 49):
            first.setdefault(t[i : i + 50], d)
    got = {r.doc_id: r for r in repeated_spans.count_repeats(docs).collect()}
    assert len(got) == len(texts)
    for d, t in texts.items():
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < d:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert (got[d].n_bytes, got[d].n_removed, got[d].kept_sha256) == (len(t), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_strings_of_a_common_passage_meet_apart(spark, docs, monkeypatch):
    rng = random.Random(4)
    passage = sentence(rng, 20).encode()
    texts = [sentence(rng, 12).encode() + passage + sentence(rng, 12).encode() for _ in range(200)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]
    anchor, _, first, last = repeated_spans.anchors(data, offsets)
    doc = np.searchsorted(offsets, first, "right") - 1
    assert np.unique(anchor, return_counts=True)[1].max() == 200
    key, *_, settled = repeated_spans.split_common(data, anchor, first, last, doc, np.ones(len(anchor), bool))
    assert np.unique(key[~settled], return_counts=True)[1].max() == 1
    monkeypatch.setattr(repeated_spans, "COMMON", 2)
    rows = [(1000 + i, t.decode(), None, None, None) for i, t in enumerate(texts)]
    test_repeated_spans_match_brute_force(docs.union(spark.createDataFrame(rows, DOCS)).repartition(6))


def test_suffix_order_sorts_by_group_and_text():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 600).astype(np.uint8)
    starts = rng.permutation(500)
    group = np.sort(rng.integers(0, 5, 500))
    order = repeated_spans.suffix_order(text, starts, group)
    keys = [(group[i], text[starts[i] : starts[i] + 50].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(500))


def test_a_million_suffixes_are_sorted_in_a_few_seconds():
    text = np.random.default_rng(5).integers(97, 99, 1_000_100).astype(np.uint8)
    starts = np.arange(1_000_000)
    started = time.process_time()
    order = repeated_spans.suffix_order(text, starts, starts // 100_000)
    assert time.process_time() - started < 4
    assert order[:100_000].max() == 99_999 and bytes(text[order[0] :][:50]) == min(bytes(text[s : s + 50]) for s in range(100_000))


def shingle_sets(texts):
    out = {}
    for d, t in texts.items():
        words, seen, own = WORD.findall((t or "").lower()), {}, set()
        for k in range(max(1, len(words) - 4)):
            gram = tuple(words[k : k + 5])
            seen[gram] = seen.get(gram, 0) + 1
            own.add((gram, seen[gram]))
        if words:
            out[d] = own
    return out


def edited_copies():
    """Invented copies of one text, each with words of its own, so that many are like some copies and unlike others."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    for d in range(300):
        text = base.copy()
        for k in rng.sample(range(150), rng.choice([1, 3, 4, 5])):
            text[k] = f"x{d}x{k}" if rng.random() < 0.7 else f"y{k}"
        yield d, " ".join(text), None, None, None


@pytest.mark.parametrize("tile", [1 << 19, 16_000])
def test_near_duplicates_among_edited_copies_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "_TILE", tile)
    test_near_duplicates_match_all_pairs(spark.createDataFrame(list(edited_copies()), DOCS))


def test_members_of_two_groups_meet_in_one_tile(spark):
    rng = random.Random(4)
    rows = [(key, d, rng.choice([0, 0, 0, d]), rng.randint(1, 9)) for key in (1, 2, 3) for d in range(key * 20)]
    rows += [(4, d, 0, 1) for d in range(50)] + [(5, d, int(d == 0), 1) for d in range(1000)]
    tiles = near_duplicates.bucket_tiles(spark.createDataFrame(rows, "key long, a long, part long, size long"), 25).collect()
    held = {}
    for t in tiles:
        held.setdefault((t.key, t.low, t.high), []).append(t)
    met = Counter()
    for (key, low, high), inside in held.items():
        for x, y in itertools.combinations(sorted(inside, key=lambda t: t.a), 2):
            met[key, x.a, y.a] += low == high or x.own != y.own
    for (key, a, part, _), (other, b, far, _) in itertools.combinations(rows, 2):
        if key == other and part != far:
            assert met[key, a, b] == 1
    assert not any(t.key == 4 for t in tiles)  # a single group has nothing to compare
    assert sum(t.key == 5 for t in tiles) < 1100  # one straggler does not copy its bucket


def test_near_duplicates_match_all_pairs(docs):
    sets = shingle_sets({r.doc_id: r.text for r in docs.collect()})
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {r.doc_id: group.get(r.doc_id, r.doc_id) for r in docs.collect()}


def test_near_duplicate_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return {name for top in disk.localDirs() for _, _, names in os.walk(top.getPath()) for name in names if name.startswith("shuffle_")}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, old = spark.conf.get(setting), files()
    texts = [(i, f"a b c d e f g h {i % 7} i j k l m n o p q r s t u v w x y z") for i in range(40)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    deadline = time.time() + 20
    while files() - old and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - old
    assert spark.conf.get(setting) == before
    assert groups.count() == 40


def test_benchmark_overlap_matches_brute_force(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(texts[5].split()[:12]).upper()), (2, "É ü"), (3, "c ab c"), (4, None), (5, "!!"), (1, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    low = lambda t: WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    want = {}
    for d, t in texts.items():
        words, hit, found = low(t), set(), set()
        for i, text in items:
            item = low(text)
            n = min(10, len(item))
            for a in range(len(item) - n + 1 if n else 0):
                for k in range(len(words) - n + 1):
                    if words[k : k + n] == item[a : a + n]:
                        hit |= set(range(k + 1, k + n + 1))
                        found.add(str(i))
        if hit:
            want[d] = (hit, sorted(found))
    got = {r.doc_id: (set(r.hit), r["items"]) for r in decontamination.contaminated_words(docs, benchmark).collect()}
    assert got == want and len(got) >= 3


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 9, (300, 10))
    x[50:60] = x[0]  # ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(999, None)], "vec_id long, vector array<int>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_products(rows, F.col("vec_id") % 20 == 0, 7).collect()}
    for q in range(0, 300, 20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, -s) for s, i in best]
    assert len(got) == 15 * 7


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    model = Tokenizer.from_file(path)
    ids = {r.doc_id: [*model.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    pieces = packing.pack(docs, path, window=64, with_ids=True).collect()
    for d, want in ids.items():
        own = sorted((p for p in pieces if p.doc_id == d), key=lambda p: p.start)
        assert [i for p in own for i in p["ids"]] == want and all(p.doc_tokens == len(want) for p in own)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == s)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        size = sum(n for _, n in own)
        assert size == 64 or size & (size - 1) == 0


def test_packing_takes_equal_short_documents_once_and_in_order():
    rng = np.random.default_rng(3)
    docs = [np.array([5, 6, 7, 1][-n:]) for n in rng.choice([1, 4], 700)]
    idf = np.ones(8, np.float32)
    tokens = sorted((d, start + k) for d, start, length, _, _ in packing.fill(docs, idf, 2048) for k in range(length))
    assert tokens == [(d, k) for d, ids in enumerate(docs) for k in range(len(ids))]
    shard = packing.Shard([docs[0]] * 700, idf)
    shard.take(0)
    assert list(shard.neighbours(0)) == list(range(1, 700))


def test_page_text_leaves_out_surroundings():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Title &amp; more</h1><p>First  <b>part</b>\n of it.<p>Second<br>line</p><form><input>Mail</form></article>"
        "<section id=comments><p>I disagree with all of this, and it is a very long remark that nobody should keep.</p></section><footer>&copy; us</footer></body></html>"
    )
    assert html.main_text(page) == "Title & more\nFirst part of it.\nSecond\nline"
    assert html.main_text(None) == html.main_text("") == html.main_text("<") .replace("<", "") == ""


def test_page_text_outside_and_inside_article_tags():
    body = ["It was the first of the days on which they had to go to the town, and she was with them.", "There is not a word of it that he has from her, as they say in the village by the sea."]
    card = "<article><a href=/x>Ten more stories for your weekend</a><p>Read on</p></article>"
    assert html.main_text(f"<body><div>{body[0]}</div><div>So.</div><div>{body[1]}</div>{card}</body>") == f"{body[0]}\nSo.\n{body[1]}"
    assert html.main_text("<article><h1>見出し</h1><p>" + "本文です。" * 50 + "</p></article><footer>x</footer>") == "見出し\n" + "本文です。" * 50


PROSE = ["It was the first of the days on which they had to go to the town, and she was with them all.", "There is not a word of it that he has from her, as they say in the village by the sea."]
BODY = f"<h1>On the way</h1><p>{PROSE[0]}</p><p>{PROSE[1]}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content has-sidebar">{BODY}<div class="sidebar"><p>{PROSE[1]}</p></div></div>',
        f'<div class="no-sidebar">{BODY}</div>',
        f'<div class="page sidebar-left">{BODY}</div>',
        f'<form action="/page.aspx"><div>{BODY}</div></form>',
        f'<article><header class="entry-header"><h1>On the way</h1></header><p>{PROSE[0]}</p><p>{PROSE[1]}</p></article>',
        f"<article>{BODY.replace('</h1>', '</h1><button>', 1)}</article>",
        f"<script src=https://x.example/>var code = 'and that is not of the text'</script>{BODY}",
        f'<div>{BODY}</div><div class="comments"><h1>Replies</h1>{"<p>" + PROSE[0] + "</p>" * 9}</div>',
    ],
)
def test_page_text_never_loses_an_article(page):
    assert html.main_text(f"<html><body>{page}</body></html>") == "\n".join(["On the way", *PROSE])


def test_page_text_of_formulas_and_unclosed_tags():
    assert html.main_text(f"<article><p>{PROSE[0]} <math><mi>a</mi><mo>=</mo><mn>2</mn></math></p></article>") == f"{PROSE[0]} a=2"
    for tag in ("<b>", "<a href=x>", "<div class=menu>", "<button>", "</i>", "<b></i>"):
        started = time.monotonic()
        html.main_text(tag * 100_000 + PROSE[0])
        assert time.monotonic() - started < 10


def test_archive_records_round_trip(spark):
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: b\r\n\r\n<p>One &amp; two</p><p>three</p>".encode()
    schema = "record_id string, target_uri string, warc_date string, payload_digest string, block_digest string, block binary"
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", None, "sha1:X", block), ("<urn:uuid:2>", None, None, None, None, None)]
    got = warc.derive_records(spark.createDataFrame(rows, schema)).collect()
    text = next(r for r in got if r.refers_to == "<urn:uuid:1>" and r.warc_type == "conversion")
    meta = next(r for r in got if r.refers_to == "<urn:uuid:1>" and r.warc_type == "metadata")
    assert bytes(text.block) == b"One & two\nthree" and text.payload_digest == warc.digest(block.split(b"\r\n\r\n")[1])
    assert b"http-x-a: b\r\n" in bytes(meta.block) and b"source-block-digest: sha1:X" in bytes(meta.block)
    head, _, rest = warc.serialize(text.asDict()).partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", head)[1])
    assert rest[:length] == bytes(text.block) and rest[length:] == b"\r\n\r\n" and len(got) == 4


@pytest.mark.parametrize("job, column, floor", [(quality.quality_scores, "quality", 0.9), (toxicity.toxicity_scores, "toxic", 0.85)])
def test_classifiers_on_held_out_labels(spark, data_root, job, column, floor):
    folder = os.path.join(data_root, "sf0.1")
    rows = job(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    hits = rows.agg(F.avg((F.col("predicted") == F.col(column)).cast("int")), F.min("score"), F.max("score")).first()
    assert hits[0] > floor and 0 <= hits[1] <= hits[2] <= 1


def test_languages_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = language.document_languages(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeated_spans.count_repeats(none).isEmpty() and near_duplicates.near_duplicate_groups(none).isEmpty()
    assert packing.pack(none, packing.default_tokenizer()).isEmpty()
    assert language.identify(none, language.fit_languages(none)).isEmpty()
    assert toxicity.fit_toxicity(none, none.select("doc_id", F.lit(1).alias("label"))) is None


def test_cached_token_ids_of_every_character(monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_WORDS", 50_000)
    encode = packing.WordTokenizer(packing.default_tokenizer())
    characters = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")]
    texts = [f"{c} ab{c}cd {c}, x{c}." for c in characters] + ["İstanbul IĞDIR, ΟΔΟΣ. don't क़लम éa"]
    plain = encode.model.encode_batch_fast(texts, add_special_tokens=False)
    for at in range(0, len(texts), 5000):
        for text, got, want in zip(texts[at : at + 5000], encode(texts[at : at + 5000]), plain[at : at + 5000], strict=True):
            assert np.frombuffer(got, "<u4").tolist() == want.ids, text


def test_cached_words_take_little_memory():
    encode = packing.WordTokenizer(packing.default_tokenizer())
    words = [np.base_repr(n, 26).lower() for n in range(10**7, 10**7 + 100_000)]
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    encode([" ".join(words)])
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 100 * len(words)

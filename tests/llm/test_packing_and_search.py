"""Packing as an exact round trip; urls, mixes and vector search against plain Python versions."""

import math
import os
import tracemalloc
import zlib
from collections import defaultdict
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from infereval.llm.mixing import mix_sources
from infereval.llm.packing import WordTokenizer, pack_documents
from infereval.llm import top_k
from infereval.llm.top_k import top_inner_products
from infereval.llm.url_rules import judge_urls


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    want = defaultdict(list)
    for row in docs.select("doc_id", "text").collect():
        want[row.doc_id].append([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1])
    got, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, vocabulary).collect():
        got[row.doc_id].append((row.doc_tokens, row.start, row.length, row.ids_crc32))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert set(got) == set(want)
    for key, pieces in got.items():
        if len(want[key]) == 1:
            ids, end = want[key][0], 0
            for total, start, length, crc in sorted(pieces):
                assert (total, start) == (len(ids), end)
                assert crc == zlib.crc32(np.array(ids[start : start + length], dtype="<u4").tobytes())
                end += length
            assert end == len(ids)
        else:
            assert sum(p[2] for p in pieces) == sum(map(len, want[key]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2048 or (end < 2048 and end & (end - 1) == 0)


def test_packing(documents, odd_docs, no_docs, vocabulary):
    check_packing(documents[0], vocabulary)
    check_packing(odd_docs, vocabulary)
    assert pack_documents(no_docs, vocabulary).count() == 0


def test_ids_of_odd_words(vocabulary, monkeypatch):
    """Words cut into parts have the ids that the tokenizer gives whole texts, also when memory is short."""
    from infereval.llm import packing

    words = [
        "it's", "'sa", "*'s", "rock'n'roll,", "a1b22", "x__*y", "ÉTÉ", "êeux***", "ß-ẞ", "İi", "ﬁn", "½a²", "naı̈ve", "e\u0301t", "漢字!",
        "don't.", "<|endoftext|>", "a<|b", "x\u00a0y", "a\u2028b", "\x1c", "..", "'", "''ll", "q'd'd", "×÷", "µm", "Σας", "ΟΔΟΣ", "0'7", "\x7f",
    ]
    monkeypatch.setattr(packing, "LEARNED_AT_ONCE", 20)
    plain = Tokenizer.from_file(vocabulary)
    for size in (1 << 17, 8):
        ours = packing.WordTokenizer(vocabulary)
        ours.words.size = ours.parts.size = size
        texts = [*words, " ".join(words), " ".join(words[::-1]), *(f"{a}{b} {b}" for a in words for b in words), ""]
        for text, ids in zip(texts, ours.ids(text.encode() for text in texts), strict=True):
            assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_of_a_large_vocabulary_are_encoded_once(vocabulary):
    """200,000 made-up words, twice: the second time, no tokenizer is needed."""
    text = " ".join(map("".join, islice(product(ascii_lowercase, repeat=4), 200_000))).encode()
    ours = WordTokenizer(vocabulary)
    first = list(ours.ids([text]))
    ours.tokenizer = ours.part_tokenizer = None
    assert list(ours.ids([text])) == first


def test_new_words_take_little_memory(vocabulary):
    """200,000 made-up words, half of them Greek: only a few are Python objects at the same time."""
    latin = map("".join, islice(product(ascii_lowercase, repeat=4), 100_000))
    greek = map("".join, islice(product("αβγδεζηθικλμνξοπρστυφχψω", repeat=4), 100_000))
    text = " ".join([*latin, *greek]).encode()
    ours = WordTokenizer(vocabulary)
    tracemalloc.start()
    try:
        assert len(list(ours.ids([text]))) == 1
        assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
    finally:
        tracemalloc.stop()


def judge(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest[: min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))]
    path = rest[len(host) :]
    path = path[: min((path.find(c) for c in "?#" if c in path), default=len(path))]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_urls(spark, sf_small):
    rules = [
        ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
        ("net", "/es/", "block"), ("net", "/fr/", "block"), ("a.net", "", "block"), ("net", "/fr/x", "allow"),
        ("b.a.net", "/e", "allow"), ("com", "/e", "block"),
    ]
    odd = [None, "", "no scheme", "http://", "HTTP://A.NET", "x://a.net?q", "x://b.a.net/en/#f", "x://ba.net/fr/xy?z",
           "x://com/en", "x://com./en", "x://Example.COM/en/1", "x://www.example.com/en/1", "x://É.com/", "a://b://c.net/es/"]
    urls = odd + [r.url for r in spark.read.parquet(os.path.join(sf_small, "pages.parquet")).select("url").collect()]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == judge(row.url, rules), row
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judge_urls(pages, none, default="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), none).count() == 0


def test_vector_search(spark, sf_small):
    stored = spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).select("vec_id", "embedding")
    size = len(stored.first().embedding)
    odd = [(100_000, None), (100_050, [float("nan")] * size), (100_100, [None] * size), (100_150, [0.5]), (None, [0.1] * size),
           (100_200, [0.25] * size), (100_201, [0.25] * size), (100_202, [0.25] * size), (100_250, [])]
    vectors = stored.unionByName(spark.createDataFrame(odd, stored.schema))
    got = defaultdict(list)
    for row in sorted(top_inner_products(vectors, F.col("vec_id") % 50 == 0).collect()):
        got[row.query_id].append((row["rank"], row.vec_id, row.score))
    usable = [
        (r.vec_id, np.floor(256 * np.array(r.embedding, dtype=np.float64)).astype(np.int64))
        for r in vectors.collect()
        if r.vec_id is not None and r.embedding and len(r.embedding) == size
        and all(x is not None and math.isfinite(x) for x in r.embedding)
    ]
    assert set(got) == {i for i, _ in usable if i % 50 == 0}
    for query, v in usable:
        if query % 50 == 0:
            best = sorted((-int(v @ w), i) for i, w in usable if i != query)[:5]
            assert got[query] == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert top_inner_products(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_mix(spark):
    """Made-up sources: each leaf comes as close to its budget as whole documents of up to 7 words allow, and
    shortages stay among siblings."""
    rows = [(i, "w " * (1 + i % 7), "en", "big") for i in range(6000)]
    rows += [(10_000 + i, "w w w", "en", "small") for i in range(100)] + [(20_000 + i, "w w", None, "other") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    total = sum(len(r[1].split()) for r in rows)
    mixed = mix_sources(
        docs, levels={"language": F.col("lang"), "source": F.col("source")},
        weights={"language": {"en": 2.0}}, budget_share=0.3, max_epochs=2,
    )
    used, seen = defaultdict(int), set()
    for row in mixed.collect():
        assert (row.doc_id, row.epoch) not in seen
        seen.add((row.doc_id, row.epoch))
        used[row.source] += len(row.text.split())
    budget = 0.3 * total
    assert used["small"] == 600  # all it has, twice
    assert abs(budget / 3 - used["other"]) <= 1
    assert abs(budget * 2 / 3 - 600 - used["big"]) <= 3.5
    one = mix_sources(docs, levels={"source": F.col("source")}, weights={"source": {"big": 0.0}}, budget_share=5.0)
    assert one.where("source = 'big'").count() == 0 and one.count() == 3100
    long = spark.createDataFrame([(i, "w " * 1000, "a") for i in range(3)], "doc_id long, text string, source string")
    for share, documents in ((0.1, 0), (0.2, 1), (0.3, 1), (0.49, 1), (0.51, 2), (1.0, 3)):
        assert mix_sources(long, levels={"source": F.col("source")}, weights={}, budget_share=share).count() == documents
    assert mix_sources(docs.limit(0), levels={"source": F.col("source")}, weights={}, budget_share=1.0).count() == 0


def test_vector_search_sends_no_blocks_through_the_driver(spark, monkeypatch):
    """Blocks of queries are repeated for every lane, so they must not be broadcast, however small they seem."""
    plans = []

    def keep_plan(df, label):
        df.collect()  # the plan is final once it has run
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(top_k, "stored", keep_plan)
    monkeypatch.setattr(top_k, "LANE_VECTORS", 50)
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(300)], "vec_id long, embedding array<float>")
    assert top_inner_products(vectors, F.col("vec_id") % 50 == 0).count() == 30
    assert plans and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]

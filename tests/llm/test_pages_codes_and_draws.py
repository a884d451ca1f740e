"""Article text on pages made up for the tests; vector codes and draws against plain Python versions."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from infereval.llm.page_wrappers import Wrapper, extract_text, infer_wrappers
from infereval.llm.target_sampling import FeatureHasher, resample_towards
from infereval.llm.vector_codes import encode_vectors, nearest_entries

# ---------------------------------------------------------------- pages (all made up)


def blog(i: int, body: str) -> str:
    return f"""<!doctype html><html><head><title>Post {i}</title><style>p > a {{}}</style></head><body class="has-sidebar">
    <header><a href=/>My site</a> daily news {i}</header><div id="cookieNotice">We use cookies {i}</div>
    <article class=post><h1>Title {i}</h1>{body}<div class="share">Share it {i}</div><form>Your name {i}<input></form></article>
    <aside><p>Popular: story {i}</p></aside><section id="comments"><article><p>Reader {i} says hello there</p></article>
    </section><script>document.write("<p>no {i}</p>")</script><footer>&copy; {i}"""


def plain(i: int, text: str) -> str:
    """A template without telling names: the article is where most of the text is."""
    links = "".join(f'<li><a href="/{i}{j}">Link {i}{j}</a>' for j in range(4))
    return f"<body><div class=x1><ul>{links}</ul></div><div class=zz><h2>Head {i}</h2><p>{text}</div><div class=q>tail {i}</div>"


LONG = "It was the longest text by far, and nothing else on the page came near it. "
PAGES = [
    ("http://a.org/1", blog(1, "<p>One &amp; two&nbsp;&lt;b&gt;<br>three<p>four <b>five</b>six"), "Title 1\nOne & two <b> three\nfour fivesix"),
    ("http://A.org/2", blog(2, "<ul><li>x <li>y</ul><p>z</p>"), "Title 2\nx\ny\nz"),
    ("http://a.org/3?q", blog(3, "<p>a</p><h2>b</h2><p>a</p><blockquote>c</blockquote><h2>b</h2>"), "Title 3\na\nb\na\nc\nb"),
    ("http://a.org/4", blog(4, ""), "Title 4"),
    *[(f"https://b.net/{i}", plain(i, LONG * i), f"Head {i}\n{(LONG * i).strip()}") for i in range(1, 5)],
    ("http://c.com/", "<p>Just text", "Just text"),
    ("http://c.com/", "<p>Just text", "Just text"),
    ("http://c.com/x", "", ""), (None, None, ""), (None, "<nav>Menu</nav>", ""),
    ("no host", "<article>" + "word <p>" * 20_000, "\n".join(["word"] * 20_000)),
    ("http://d.com/", "a < b and <article><p title='x>y'>1 < 2 <!-- no --> &#233;&eacute; 漢</p><p", "1 < 2 éé 漢"),
]


def test_articles(spark):
    rows = [(i, url, html, "old", 1) for i, (url, html, _) in enumerate(PAGES)]
    random.Random(4).shuffle(rows)
    schema = "page_id long, url string, html string, text string, n_chars int"
    for parts in (1, 5):
        got = extract_text(spark.createDataFrame(rows, schema).repartition(parts)).collect()
        assert {r.page_id: r.text for r in got} == {i: text for i, (_, _, text) in enumerate(PAGES)}
        assert all(r.url == PAGES[r.page_id][0] and r.n_chars == len(r.text) for r in got)
    assert extract_text(spark.createDataFrame([], schema)).count() == 0


def test_wrapper_groups(spark):
    """What a page lacks is optional; what it returns to is one repeated group, in whichever order pages come."""
    pages = ["<h1>a</h1><p>b<p>c", "<h1>a</h1><p>b<h2>c</h2><p>d", "<p>b</p><footer>x</footer>"]
    for order in (pages, pages[::-1]):
        df = spark.createDataFrame([("h", page) for page in order], "host string, html string").repartition(3)
        (row,) = infer_wrappers(df).collect()
        text = Wrapper.load(row.wrapper).expression()
        assert text.startswith("(<h1>#</h1>)?(") and text.endswith(")+(<footer>#</footer>)?")
        assert "<p>#</p>" in text and "(<h2>#</h2>)?" in text


def test_template_phrases():
    """Text that never changes beside an article that does belongs to the template."""
    wrapper = Wrapper()
    for i in range(4):
        wrapper.add_page(f"<article><h3>From our desk</h3><h1>News {i}</h1><p>Text {i}</article>")
    assert [path.rsplit("/", 1)[1] for path in wrapper.article_slots()[0]] == ["h1", "p"]
    copies = Wrapper()
    for _ in range(4):
        copies.add_page("<article><h1>News</h1><p>Text</article>")
    assert len(copies.article_slots()[0]) == 2


def test_articles_of_the_table(spark, sf_small):
    """Every page's ``article`` element, cut out with a plain pattern that fits this table only."""
    from html import unescape

    pages = spark.read.parquet(os.path.join(sf_small, "pages.parquet"))
    source = {r.page_id: r.html for r in pages.collect()}
    for row in extract_text(pages).collect():
        inside = re.search(r"<article>(.*?)(</article>|\Z)", source[row.page_id], re.DOTALL)[1]
        parts = [re.sub("</?b>|<br>", "", part) for part in re.split("</?(?:p|h1)>", inside)]
        assert row.text == "\n".join(filter(None, (" ".join(unescape(part).split()) for part in parts)))


# ---------------------------------------------------------------- vector codes


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    values = np.floor(256 * np.array([v for _, v, _ in kept], dtype=np.float64)).astype(int).reshape(len(kept), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((values[:, :, None] - books[None]) ** 2).sum(-1)
        code, error = distance.argmin(2), distance.min(2).sum(1)
        for p in range(0 if last else parts):
            for e in range(len(books[p])):
                if (code[:, p] == e).any():
                    books[p, e] = values[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    of_label = {}
    for (_, _, label), e in zip(kept, error):
        of_label[label] = of_label.get(label, 0) + int(e)
    return sorted((i, bytes(c.tolist()).hex(), int(e), of_label[label], digest) for (i, _, label), c, e in zip(kept, code, error))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vector_codes(spark, data_root, scale):
    vectors = spark.read.parquet(os.path.join(data_root, scale, "embeddings.parquet"))
    assert sorted(map(tuple, encode_vectors(vectors).collect())) == plain_codes(map(tuple, vectors.collect()))


def test_odd_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.1, 2.0]) for _ in range(32)], rng.choice([None, 1])) for i in range(90)]
    rows += [(90, None, 1), (91, [None] * 32, 1), (92, [float("nan")] * 32, 1), (93, [float("inf")] * 32, 1), (94, [], 1)]
    for chosen in (rows, rows[:3], rows[90:]):
        df = spark.createDataFrame([(*r, "x") for r in chosen], "vec_id long, embedding array<float>, label int, code string")
        usable = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in chosen if i < 90]
        got = sorted(map(tuple, encode_vectors(df.repartition(3)).collect()))
        assert got == (plain_codes(usable) if usable else [])


def test_nearest_entries_in_large_tries():
    rng = np.random.default_rng(1)
    parts = np.unique(rng.integers(-9, 9, (60_000, 4)), axis=0)
    entries = rng.integers(-9, 9, (20, 4))
    for values, width in ((parts, 4), (np.arange(20_000)[:, None], 1)):
        found, error = nearest_entries(values, entries[:, :width])
        distance = ((values[:, None] - entries[None, :, :width]) ** 2).sum(-1)
        assert (found == distance.argmin(1)).all() and (error == distance.min(1)).all()


# ---------------------------------------------------------------- draws towards a target


def plain_features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain_draw(docs, target):
    found = [(i, plain_features(text)) for i, text in docs]
    counts = [np.bincount(sum(fs, []) or [0], minlength=10_000) * bool(sum(fs, [])) for fs in (
        [f for _, f in found], [plain_features(text) for text in target])]
    total, wanted = (int(c.sum()) + 10_000 for c in counts)
    gain = [math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(*(c.tolist() for c in counts))]
    rows = []
    for i, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


def test_draws(spark, documents, odd_docs, no_docs, sf_small):
    benchmark = spark.read.parquet(os.path.join(sf_small, "benchmark.parquet"))
    target = [r.text for r in benchmark.collect()]
    got = resample_towards(documents[0], benchmark).collect()
    assert sorted(map(tuple, got), key=repr) == plain_draw([(r.doc_id, r.text) for r in documents[1]], target)
    got = resample_towards(odd_docs, benchmark).collect()
    assert sorted(map(tuple, got), key=repr) == plain_draw([(r.doc_id, r.text) for r in odd_docs.collect()], target)
    assert resample_towards(no_docs, benchmark).count() == 0
    assert resample_towards(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_features_of_long_texts(monkeypatch):
    """A text cut into slices gives the features of the whole, with and without known words."""
    from infereval.llm import target_sampling

    text = "The end, and THE 2nd end: é漢 a-b " * 300
    monkeypatch.setattr(target_sampling, "SLICE_BYTES", 100)
    for words, pairs in (({}, {}), ({b"the": zlib.crc32(b"the")}, {(b"the", b"end"): zlib.crc32(b"the end") % 10_000})):
        found = np.concatenate(list(FeatureHasher(words, pairs, 10_000).features(text.encode())))
        assert sorted(found.tolist()) == sorted(plain_features(text))

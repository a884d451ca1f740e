"""Near copies against all pairs of shingle sets; components against a union-find."""

import random
import re

from infereval.llm.components import connected_components
from infereval.llm.jaccard_join import near_copies


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingle_set(text, size):
    words = words_of(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def all_pairs(rows, size, percent):
    """Component of every key by comparing every pair of rows."""
    sets = [(key, shingle_set(text, size)) for key, text in rows if key is not None]
    holders = {}
    for i, (_, s) in enumerate(sets):
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    links = set()
    for i, (a, s) in enumerate(sets):
        for j in {j for shingle in s for j in holders[shingle] if j > i}:
            t = sets[j][1]
            if 100 * len(s & t) >= percent * len(s | t):
                links.add((a, sets[j][0]))
    return roots({key for key, _ in sets}, links)


def compare(docs, rows, size, percent):
    want = all_pairs(rows, size, percent)
    got = near_copies(docs, shingle_words=size, percent=percent).collect()
    assert len(got) == len(rows)
    assert sorted((r.n_shingles for r in got)) == sorted(len(shingle_set(t, size)) for _, t in rows)
    for row in got:
        assert row.component_id == (None if row.doc_id is None else want[row.doc_id]), row


def test_documents(documents):
    docs, rows = documents
    for size, percent in ((3, 90), (5, 80)):
        compare(docs, [(r.doc_id, r.text) for r in rows], size, percent)


def test_edited_copies(spark):
    """Made-up texts: one large group of copies, each with a few words changed, and chains of edits."""
    random.seed(4)
    def word():
        return "".join(random.choices("abcdefgh", k=5))

    base = [word() for _ in range(120)]
    rows = []
    for i in range(250):
        text = list(base)
        for _ in range(random.randrange(6)):
            text[random.randrange(len(text))] = word()
        rows.append((i, " ".join(text)))
    for i in range(250, 290):
        base[random.randrange(len(base))] = word()
        rows.append((i, " ".join(base)))
    docs = spark.createDataFrame(random.sample(rows, len(rows)), "doc_id long, text string")
    compare(docs, rows, 3, 90)
    compare(docs, rows, 5, 80)


def test_odd_rows(odd_docs, no_docs):
    compare(odd_docs, [(r.doc_id, r.text) for r in odd_docs.collect()], 3, 90)
    assert near_copies(no_docs).count() == 0


def test_components_of_random_graphs(spark):
    random.seed(2)
    links = [(random.randrange(200), random.randrange(200)) for _ in range(110)] + [(i, i + 1) for i in range(300, 360)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = roots({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if any(n in link and link[0] != link[1] for link in links)}

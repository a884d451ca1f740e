"""Longest common subsequence helpers for ROUGE-L and ROUGE-Lsum.

Both use the bit-parallel LCS recurrence (Allison and Dix 1986; Hyyro 2004): one integer
per row of the dynamic-programming table, whose zero bits mark where the LCS length grows.
A row costs one big-integer add and a few logical operations, so a pair of texts with
thousands of tokens is scored exactly in milliseconds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence


def _masks(seq: Sequence[str]) -> dict[str, int]:
    masks: dict[str, int] = {}
    for j, tok in enumerate(seq):
        masks[tok] = masks.get(tok, 0) | (1 << j)
    return masks


def lcs_length(a: Sequence[str], b: Sequence[str]) -> int:
    """Length of the longest common subsequence of two token sequences."""
    if len(a) == 0 or len(b) == 0:
        return 0
    if len(b) > len(a):
        a, b = b, a
    masks = _masks(b)
    full = (1 << len(b)) - 1
    v = full
    for tok in a:
        m = masks.get(tok)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & full
    return len(b) - v.bit_count()


def lcs_positions(ref: Sequence[str], cand: Sequence[str]) -> list[int]:
    """Positions in ``ref`` of one LCS with ``cand``, found by backtracking from both ends.

    On equal tokens the pair is taken; otherwise the step goes back in ``cand`` when that
    keeps a strictly longer LCS, else back in ``ref``.
    """
    n, m = len(ref), len(cand)
    if n == 0 or m == 0:
        return []
    masks = _masks(cand)
    full = (1 << m) - 1
    rows = [full]
    v = full
    for tok in ref:
        mk = masks.get(tok)
        if mk:
            u = v & mk
            v = ((v + u) | (v - u)) & full
        rows.append(v)

    def table(i: int, j: int) -> int:
        low = rows[i] & ((1 << j) - 1)
        return j - low.bit_count()

    out: list[int] = []
    i, j = n, m
    while i > 0 and j > 0:
        if ref[i - 1] == cand[j - 1]:
            out.append(i - 1)
            i -= 1
            j -= 1
        elif table(i, j - 1) > table(i - 1, j):
            j -= 1
        else:
            i -= 1
    out.reverse()
    return out


def summary_lcs_hits(ref_lines: Sequence[Sequence[str]], cand_lines: Sequence[Sequence[str]]) -> int:
    """ROUGE-Lsum hits: union-LCS tokens per reference line, clipped by whole-text counts."""
    ref_counts = Counter(t for line in ref_lines for t in line)
    cand_counts = Counter(t for line in cand_lines for t in line)
    if not ref_counts or not cand_counts:
        return 0
    hits = 0
    for line in ref_lines:
        union: set[int] = set()
        for cand in cand_lines:
            union.update(lcs_positions(line, cand))
        for pos in sorted(union):
            tok = line[pos]
            if ref_counts[tok] > 0 and cand_counts[tok] > 0:
                hits += 1
                ref_counts[tok] -= 1
                cand_counts[tok] -= 1
    return hits


def ngram_hits(a: Sequence[str], b: Sequence[str], n: int) -> int:
    """Clipped n-gram overlap: sum over distinct n-grams of min(count in a, count in b)."""
    if len(a) < n or len(b) < n:
        return 0
    if n == 1:
        ca, cb = Counter(a), Counter(b)
    else:
        ca = Counter(zip(*(a[i:] for i in range(n))))
        cb = Counter(zip(*(b[i:] for i in range(n))))
    if len(ca) > len(cb):
        ca, cb = cb, ca
    return sum(min(c, cb[g]) for g, c in ca.items() if g in cb)

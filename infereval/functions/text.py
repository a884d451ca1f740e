"""Column expressions for tokens and lengths; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters Python's ``str.split()`` treats as white space, as a Java regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

#: A ROUGE token: a maximal run of ASCII lower-case letters and digits after lower-casing.
ROUGE_TOKEN_PATTERN = "[a-z0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: str | Column) -> Column:
    """Non-empty pieces of ``text`` split on Unicode white space; null stays null."""
    pattern = WHITESPACE_CLASS.replace("[", "[^", 1) + "+"
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def whitespace_token_count(text: str | Column) -> Column:
    """Number of white-space separated pieces; null for null text, 0 for blank text."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None)).otherwise(F.size(whitespace_tokens(t))).cast("int")


def rouge_tokens(text: str | Column) -> Column:
    """ROUGE tokens: lower-case, then maximal ``[a-z0-9]`` runs. Null text has no tokens."""
    t = _col(text)
    toks = F.regexp_extract_all(F.lower(t), F.lit(ROUGE_TOKEN_PATTERN), 0)
    return F.coalesce(toks, F.array().cast("array<string>"))


def split_lines(text: str | Column) -> Column:
    """Non-empty lines of ``text`` split on ``\\n``; null text gives an empty list."""
    t = _col(text)
    lines = F.split(t, "\n", -1)
    return F.coalesce(F.filter(lines, lambda s: F.length(s) > 0), F.array().cast("array<string>"))


def ngrams(tokens: str | Column, n: int, joiner: str | None = None) -> Column:
    """The list of n-grams of a token list, in order; empty when there are fewer than n.

    A 1-gram is the token itself. Longer grams are token arrays, or strings joined with
    ``joiner`` when the tokens can never contain it (then grams compare faster).
    """
    toks = _col(tokens)
    if n == 1:
        return toks

    def gram(i):
        part = F.slice(toks, i, n)
        return F.array_join(part, joiner) if joiner is not None else part

    empty = "array<string>" if joiner is not None else "array<array<string>>"
    count = F.size(toks) - F.lit(n - 1)
    return F.when(
        count > 0,
        F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), gram),
    ).otherwise(F.array().cast(empty))

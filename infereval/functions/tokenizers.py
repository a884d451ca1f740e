"""Token counters: a function from a text column to an int column of token counts.

``whitespace_counter`` and ``regex_counter`` are native expressions. ``SubwordCounter``
wraps a subword vocabulary in an iterator pandas UDF: the tokenizer is loaded once per
Python worker and applied to whole Arrow batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from infereval.functions.text import whitespace_token_count

TokenCounter = Callable[[Column], Column]


def whitespace_counter(text: Column) -> Column:
    """Count of white-space separated pieces; no special tokens are added."""
    return whitespace_token_count(text)


def regex_counter(pattern: str) -> TokenCounter:
    """A counter of the matches of ``pattern``; null text stays null."""

    def count(text: Column) -> Column:
        return F.when(text.isNull(), F.lit(None)).otherwise(
            F.size(F.regexp_extract_all(text, F.lit(pattern), 0))
        ).cast("int")

    return count


#: Characters of the texts that are encoded together; a longer text is encoded alone.
ENCODED_AT_ONCE = 1 << 18

_LOADED: dict[tuple, object] = {}


def _load(kind: str, path: str, pattern: str | None):
    key = (kind, path, pattern)
    if key not in _LOADED:
        if kind == "tokenizers":
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already share the cores
            from tokenizers import Tokenizer

            tok = Tokenizer.from_file(path)
            tok.encode_special_tokens = True
            _LOADED[key] = tok
        elif kind == "tiktoken":
            import base64

            import tiktoken

            with open(path, "rb") as fh:
                ranks = {base64.b64decode(a): int(b) for a, b in (ln.split() for ln in fh if ln.strip())}
            _LOADED[key] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        elif kind == "sentencepiece":
            import sentencepiece

            _LOADED[key] = sentencepiece.SentencePieceProcessor(model_file=path)
        else:
            raise ValueError(f"unknown tokenizer kind {kind!r}")
    return _LOADED[key]


def _portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``ENCODED_AT_ONCE`` characters at most."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > ENCODED_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


class SubwordCounter:
    """Counts tokens of a subword vocabulary, including special tokens it adds.

    ``kind`` is ``"tokenizers"`` (a ``tokenizer.json``), ``"tiktoken"`` (a rank file, with
    its split ``pattern``) or ``"sentencepiece"`` (a ``.model`` file). The file must be
    readable on every executor. The UDF is marked non-deterministic so that a count used both
    in a filter and in the output is computed once.
    """

    def __init__(
        self,
        path: str,
        kind: str = "tokenizers",
        add_special_tokens: bool = True,
        pattern: str | None = None,
    ):
        self.path, self.kind, self.add_special, self.pattern = path, kind, add_special_tokens, pattern
        kind_, path_, add_, pat_ = kind, path, add_special_tokens, pattern

        def lengths(tok, texts: list[str]) -> list[int]:
            if kind_ == "tokenizers":
                return [len(e) for e in tok.encode_batch(texts, add_special_tokens=add_)]
            if kind_ == "tiktoken":
                return [len(x) for x in tok.encode_ordinary_batch(texts)]
            # These models name no standard set of special tokens, so none are counted.
            return [len(x) for x in tok.encode(texts)]

        def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tok = _load(kind_, path_, pat_)
            for texts in batches:
                mask = texts.notna()
                # Encodings take many times the memory of their texts, so few are held at a time.
                it = (n for portion in _portions(map(str, texts[mask])) for n in lengths(tok, portion))
                yield pd.Series([next(it) if m else None for m in mask.tolist()], dtype="Int32")

        self._udf = F.pandas_udf(counts, "int").asNondeterministic()

    def __call__(self, text: Column) -> Column:
        return self._udf(text)

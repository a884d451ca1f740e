"""Subword token counts."""

import pandas as pd

from infereval.functions import tokenizers
from infereval.functions.tokenizers import ENCODED_AT_ONCE, SubwordCounter


class WordList:
    """Stands in for a vocabulary: one token per word. Notes how many characters it encodes at once."""

    def __init__(self):
        self.most = 0

    def encode_batch(self, texts, add_special_tokens):
        self.most = max(self.most, sum(map(len, texts)))
        return [Encoded(text) for text in texts]


class Encoded:
    def __init__(self, text):
        self.ids = text.split()

    def __len__(self):
        return len(self.ids)


def test_few_texts_are_encoded_at_once(spark, monkeypatch):
    vocabulary = WordList()
    monkeypatch.setitem(tokenizers._LOADED, ("tokenizers", "words", None), vocabulary)
    texts = [None if i % 10 == 0 else "word " * (i % 500) for i in range(5000)]
    (counts,) = SubwordCounter("words")._udf.func(iter([pd.Series(texts)]))
    assert [None if pd.isna(n) else n for n in counts] == [None if t is None else len(t.split()) for t in texts]
    assert 0 < vocabulary.most <= ENCODED_AT_ONCE
    (none,) = SubwordCounter("words")._udf.func(iter([pd.Series([None, None])]))
    assert none.isna().all()

"""Drawing documents that look like a target collection, by importance of their words and word pairs.

Words and pairs of neighbouring words fall into hash buckets by CRC-32. A bucket that the target
collection fills more than the corpus does has a positive gain; a document's weight is the mean gain
of its features, and noise from a hash of its key turns the highest scores into a random draw
that favours high weights.

Frequent words and pairs make up most of a text, so they are looked up: every task holds the CRC
state of each frequent word and the bucket of each frequent pair. A feature of the long tail is
hashed on the spot, a pair by carrying on from its first word's state. Both ways give the same
bucket, so the choice of frequent features, taken from a bounded sample, changes only the speed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.functions.hashing import fast_unit
from infereval.llm.sampling import sum_arrays
from infereval.llm.storage import stored
from infereval.llm.text_arrays import with_columns
from infereval.operators.ordering import with_ordinal

BUCKETS = 10_000
#: The sample that frequent features are taken from, and how many of them every task holds.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARS = 10_000
FREQUENT_WORDS = 1 << 15
FREQUENT_PAIRS = 1 << 17
#: Bytes of a text that are split into words at once.
SLICE_BYTES = 1 << 20

#: Digits, ASCII letters in lower case, and all bytes of other letters stay; the rest parts words.
_LETTERS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists of bounded length."""
    clean = text.translate(_LETTERS)
    start = 0
    while start < len(clean):
        end = clean.find(b" ", start + SLICE_BYTES)
        end = len(clean) if end < 0 else end
        yield clean[start:end].split()
        start = end


class _Words(dict):
    """CRC-32 of words; those that it does not hold are hashed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class _Pairs(dict):
    """Buckets of word pairs; those that it does not hold carry on from the first word's CRC-32."""

    def __init__(self, known: dict, words: _Words, buckets: int):
        super().__init__(known)
        self.words, self.buckets = words, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.words[pair[0]]) % self.buckets


class FeatureHasher:
    """Buckets of all words and word pairs of a text."""

    def __init__(self, words: dict[bytes, int], pairs: dict[tuple[bytes, bytes], int], buckets: int):
        self.buckets = buckets
        self.words = _Words(words)
        self.pairs = _Pairs(pairs, self.words, buckets)

    def features(self, text: bytes) -> Iterator[np.ndarray]:
        """Buckets of the text's features, in pieces of bounded length; the first piece starts with its words."""
        last: list[bytes] = []
        for words in word_runs(text):
            if words:
                alone = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words)) % self.buckets
                both = zip(chain(last, words), words if last else islice(words, 1, None))
                pairs = np.fromiter(map(self.pairs.__getitem__, both), dtype=np.int64)
                last = words[-1:]
                yield np.concatenate([alone, pairs])


def frequent_features(docs: DataFrame, key: str, text: str, buckets: int) -> tuple[dict, dict]:
    """CRC-32 of frequent words and buckets of frequent pairs, from a bounded sample of texts."""
    chosen = docs.where(fast_unit(23, key) < SAMPLE_TEXTS / max(1, docs.count()))
    sample = chosen.select(text).where(F.length(text) <= SAMPLE_CHARS).limit(2 * SAMPLE_TEXTS).toArrow()
    words, pairs = Counter(), Counter()
    for value in sample[text].to_pylist():
        for run in word_runs(value.encode()):
            words.update(run)
            pairs.update(zip(run, run[1:]))
    states = {w: crc32(w) for w, _ in words.most_common(FREQUENT_WORDS)}
    return states, {p: crc32(b" ".join(p)) % buckets for p, n in pairs.most_common(FREQUENT_PAIRS) if n > 1}


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * ln of the ratio of smoothed shares), target to corpus, for every bucket."""
    n = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], dtype=np.int64)


def resample_towards(
    docs: DataFrame, target: DataFrame, *, percent: int = 25, min_words: int = 20, buckets: int = BUCKETS,
    seed: int = 7, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; ``rank`` marks the draw.

    Words are runs of digits and letters, A to Z in lower case; features are all words and all pairs
    of neighbours, repeats included. Of the documents with at least ``min_words`` words, ``percent``
    in a hundred are drawn, those with the highest scores, ties going to the smaller key; ``rank``
    counts them from 1 and is null for all others. A null text counts as empty, which weighs 0. A
    null key draws its noise like an empty one and comes first on ties; rows that repeat a key are
    scored each on its own. ``target`` needs the column ``text``; no other columns are read.
    """
    spark = docs.sparkSession
    docs = docs.select(key, text)
    shared = spark.sparkContext.broadcast((*frequent_features(docs, key, text, buckets), buckets))
    hasher: list[FeatureHasher] = []  # built once per task

    def features(value: bytes | None) -> Iterator[np.ndarray]:
        if not hasher:
            hasher.append(FeatureHasher(*shared.value))
        return hasher[0].features(value or b"")

    def texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
        return (value.as_buffer().to_pybytes() if value.is_valid else None for value in batch.column(text).cast(pa.large_binary()))

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(buckets, dtype=np.int64)
        for value in texts(batch):
            for found in features(value):
                total += np.bincount(found, minlength=buckets)
        return total

    gains = bucket_gains(
        sum_arrays(docs.select(text), count, buckets), sum_arrays(target.select(text), count, buckets)
    )

    def weigh(batches):
        for batch in batches:
            sizes, weights = [], []
            for value in texts(batch):
                size = total = 0
                for found in features(value):
                    size += len(found)
                    total += int(gains[found].sum())
                sizes.append(size)
                weights.append(total // size if size else 0)
            more = {"n_features": pa.array(sizes, pa.int64()), "weight": pa.array(weights, pa.int64())}
            yield with_columns(batch, more, drop=(text,))

    key_type = docs.schema[key].dataType.simpleString()
    weighed = docs.mapInArrow(weigh, f"`{key}` {key_type}, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    unit = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(unit)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "weighed-documents")
    enough = F.col("n_features") >= 2 * min_words - 1
    ordered = with_ordinal(
        scored.where(enough).withColumn("_low", -F.col("score")), ["_low", key], total_col="_all"
    )
    drawn = F.when(F.col("ord") < F.floor(F.col("_all") * percent / 100), F.col("ord") + 1)
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ordered.withColumn("rank", drawn).drop("_low", "_all", "ord").unionByName(rest)

"""Log-probability of texts under a backoff n-gram model that keeps every n-gram.

Tokens are words (A-Z folded) and one end per text. Every n-gram of the training texts keeps its
count and its number of distinct followers, however rare it is and however many there are. They
lie in a stored table, dealt by hash into parts. Texts are scored in blocks: a block asks each part
once for the n-grams it holds, and the answers return to the block, which adds up its texts.

The most frequent words, at most ``MOST_CODES``, have codes, and an n-gram of up to three of them is
written as their codes in one 64-bit id. Any other n-gram has a hash with the highest bit set as
its id, and its context's id beside it.

Smoothing subtracts ``DISCOUNT`` from every count and gives the rest to the shorter context;
below single words it goes to one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.llm.storage import stored
from infereval.llm.text_arrays import find_words, mix, text_chunks

MOST_CODES = 1 << 20
DISCOUNT = 0.5
END = np.uint64(1)
#: Tokens after which a block is closed; bounds the memory of a task.
BLOCK_TOKENS = 1 << 19
#: The n-grams are dealt into at least so many parts, and more for more than 2**29 tokens.
LEAST_PARTS = 512
#: Parts are asked in so many turns; only one turn's n-grams are on their way, and on disk, at a time.
TURNS = 3

_CODE_BITS = np.uint64(21)
_HASHED = np.uint64(1 << 63)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PART_SCHEMA = "part int, block long, size int, ids binary, contexts binary, counts binary, followers binary"


@dataclass
class NgramModel:
    """Counts of all n-grams (a DataFrame) and the codes of common words."""

    ngrams: DataFrame  # rows of _PART_SCHEMA; the entries of one id add up
    parts: int
    order: int
    tokens: int  # all training tokens
    distinct: int
    common: np.ndarray  # hashes of common words, ascending
    codes: np.ndarray  # their codes from 1, frequent words first


@contextmanager
def _lean_writes(spark: SparkSession):
    """Within it, Arrow batches are short, as rows hold up to megabytes, and a query's shuffle files go once it is written."""
    wanted = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "128",
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _packed(values: np.ndarray) -> bytes:
    """Integers compressed byte by byte: first all lowest bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return bytes([values.itemsize]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: str = "u") -> np.ndarray:
    width = data[0]
    planes = pa.decompress(data[1:], decompressed_size=size * width, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, size).T.copy().view(f"{kind}{width}").ravel()


def _small(values: np.ndarray) -> bytes:
    """Integers of 0 or more in the fewest bytes that hold them."""
    return _packed(values.astype(np.min_scalar_type(int(values.max(initial=0)))))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            streams = [_tokens(chunk)[0] for chunk in text_chunks(batch.column(0))]
            if streams:
                tokens = np.sort(np.concatenate(streams))
                first = _run_starts(tokens)
                counts = np.diff(np.append(first, len(tokens)))
                yield pa.RecordBatch.from_pydict({"token": tokens[first].view(np.int64), "count": counts})

    partial = texts.mapInArrow(count, "token long, count long")
    return partial.groupBy("token").agg(F.sum("count").alias("count"))


def _tokens(chunk) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end token after each row, and the row offsets."""
    words = find_words(chunk, fold_case=True)
    return np.insert(words.hashes, words.rows[1:], END), words.rows + np.arange(chunk.rows + 1)


def _run_starts(ordered: np.ndarray) -> np.ndarray:
    if len(ordered) == 0:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def _symbols(tokens: np.ndarray, common: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The code of every common word, and the marked hash of every other."""
    if len(common) == 0:
        return tokens | _HASHED
    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
    return np.where(common[at] == tokens, codes[at], tokens | _HASHED)


def _coded_blocks(batches, text: str, common: np.ndarray, codes: np.ndarray) -> Iterator[tuple]:
    """Symbols and text lengths of blocks of rows, and the batch slices that hold the rows."""
    symbols, lengths, rows, held = [], [], [], 0
    for batch in batches:
        done = 0
        for chunk in text_chunks(batch.column(text)):
            tokens, offsets = _tokens(chunk)
            symbols.append(_symbols(tokens, common, codes))
            lengths.append(np.diff(offsets))
            held += len(tokens)
            if held >= BLOCK_TOKENS:
                end = chunk.first + chunk.rows
                yield np.concatenate(symbols), np.concatenate(lengths), [*rows, batch.slice(done, end - done)]
                symbols, lengths, rows, held, done = [], [], [], 0, end
        if done < batch.num_rows:
            rows.append(batch.slice(done))
    if symbols:
        yield np.concatenate(symbols), np.concatenate(lengths), rows


def _ngrams(symbols: np.ndarray, lengths: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n: where n-grams start, their ids and the ids of their contexts (0 for single words)."""
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(symbols))  # tokens up to the row's end
    starts, ids = np.arange(len(symbols)), symbols
    found = [(starts, ids, np.zeros(len(ids), dtype=np.uint64))]
    for n in range(2, order + 1):
        longer = left[starts] >= n
        starts, contexts = starts[longer], ids[longer]
        last = symbols[starts + n - 1]
        ids = mix(contexts * _FACTOR + last) | _HASHED
        if n <= 3:
            ids = np.where((contexts | last) < _HASHED, (contexts << _CODE_BITS) | last, ids)
        found.append((starts, ids, contexts))
    return found


def _contexts(ids: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Contexts of ascending ids; ``hashed`` holds those of the marked ids, which come last."""
    return np.concatenate([ids[: len(ids) - len(hashed)] >> _CODE_BITS, hashed])


def _part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mix(ids) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.uint32)


def _dealt(ids: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ascending ids by part, and where each part begins in it."""
    part = _part_of(ids, parts)
    return np.argsort(part, kind="stable"), np.append(0, np.cumsum(np.bincount(part, minlength=parts)))


def _part_rows(block: int, parts: int, ids, contexts=None, counts=None, followers=None) -> Iterator[pa.RecordBatch]:
    """One row for every part that has some of the ascending ids; followers may be negative."""
    order, bounds = _dealt(ids, parts)
    rows = []
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        at = order[bounds[part] : bounds[part + 1]]
        own = ids[at]
        rows.append({
            "part": part, "block": block, "size": len(at), "ids": _packed(own),
            "contexts": None if contexts is None else _packed(contexts[at][own >= _HASHED]),
            "counts": None if counts is None else _small(counts[at]),
            "followers": None if followers is None else _packed(followers[at].astype(np.int32)),
        })
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_PART_ARROW)


_PART_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()),
    ("contexts", pa.binary()), ("counts", pa.binary()), ("followers", pa.binary()),
])


def _groups(batches, key: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows with the same key, from batches in the order of the key."""
    last, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row[key] != last:
                yield last, rows
                rows = []
            last = row[key]
            rows.append(row)
        del batch
        pa.default_memory_pool().release_unused()
    if rows:
        yield last, rows


def _added_up(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all rows, once each and ascending, with counts, followers, the number of rows and one place."""
    ids = np.concatenate([_unpacked(r["ids"], r["size"]) for r in rows])
    counts = np.concatenate([_unpacked(r["counts"], r["size"]).astype(np.int64) for r in rows])
    followers = np.concatenate([_unpacked(r["followers"], r["size"], "i").astype(np.int64) for r in rows])
    order = np.argsort(ids)
    ids = ids[order]
    first = _run_starts(ids)
    times = np.diff(np.append(first, len(ids)))
    return ids[first], np.add.reduceat(counts[order], first), np.add.reduceat(followers[order], first), times, order[first]


def _count_ngrams(texts: DataFrame, order: int, parts: int, common: np.ndarray, codes: np.ndarray) -> DataFrame:
    """All n-grams of 1 to ``order`` tokens with counts and followers, in rows of ``_PART_SCHEMA``.

    Each block counts its own n-grams and their followers. An n-gram of k blocks was then counted
    k times among the followers of its context; rows with negative numbers take that back.
    """

    text = texts.columns[0]

    def count(batches):
        for symbols, lengths, _ in _coded_blocks(batches, text, common, codes):
            found = _ngrams(symbols, lengths, order)
            ids = np.concatenate([f[1] for f in found])
            contexts = np.concatenate([f[2] for f in found])
            hashed = np.flatnonzero(ids >= _HASHED)
            hashed = hashed[np.argsort(ids[hashed])]
            marked, marked_contexts = ids[hashed], contexts[hashed]
            del found, contexts
            ids.sort()
            first = _run_starts(ids)
            counts = np.diff(np.append(first, len(ids)))
            ids = ids[first]
            contexts = _contexts(ids, marked_contexts[_run_starts(marked)])
            used = np.sort(contexts[contexts > 0])
            first = _run_starts(used)
            followers = np.zeros(len(ids), dtype=np.int32)
            followers[np.searchsorted(ids, used[first])] = np.diff(np.append(first, len(used)))
            yield from _part_rows(0, parts, ids, contexts, counts, followers)

    def merge(batches):
        again, held = [], 0
        for part, rows in _groups(batches, "part"):
            ids, counts, followers, times, place = _added_up(rows)
            contexts = np.concatenate([_row_contexts(r) for r in rows])[place]
            yield pa.RecordBatch.from_pylist([{
                "part": part, "block": 0, "size": len(ids), "ids": _packed(ids), "contexts": None,
                "counts": _small(counts), "followers": _packed(followers.astype(np.int32)),
            }], schema=_PART_ARROW)
            more = (times > 1) & (contexts > 0)
            again.append((contexts[more], times[more] - 1))
            held += len(again[-1][0])
            if held >= BLOCK_TOKENS:
                yield from take_back(again)
                again, held = [], 0
        if held:
            yield from take_back(again)

    def take_back(again):
        contexts, times = (np.concatenate(x) for x in zip(*again))
        order = np.argsort(contexts)
        contexts = contexts[order]
        first = _run_starts(contexts)
        less = -np.add.reduceat(times[order], first)
        yield from _part_rows(0, parts, contexts[first], None, np.zeros(len(first), dtype=np.int64), less)

    blocks = texts.mapInArrow(count, _PART_SCHEMA)
    return blocks.repartition("part").sortWithinPartitions("part").mapInArrow(merge, _PART_SCHEMA)


def _row_contexts(row: dict) -> np.ndarray:
    ids = _unpacked(row["ids"], row["size"])
    return _contexts(ids, _unpacked(row["contexts"], int((ids >= _HASHED).sum())))


def fit_ngram_model(texts: DataFrame, *, text: str = "text", order: int = 3) -> NgramModel:
    """Count all n-grams of all texts. A null or empty text still counts one end token."""
    texts = texts.select(text)
    counts = stored(_count_tokens(texts), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    least, words = total + 1, 0
    for count, more in sorted(counts.groupBy("count").agg(F.count("*")).collect(), reverse=True):
        words += more
        if words > MOST_CODES:
            break
        least = count
    table = counts.where(F.col("count") >= least).toArrow()
    tokens = table["token"].to_numpy().astype(np.int64).view(np.uint64)
    codes = np.empty(len(tokens), dtype=np.uint64)
    codes[np.lexsort((tokens, -table["count"].to_numpy()))] = np.arange(1, len(tokens) + 1, dtype=np.uint64)
    by_hash = np.argsort(tokens)
    common, codes = tokens[by_hash], codes[by_hash]
    parts = max(LEAST_PARTS, total >> 20)
    with _lean_writes(texts.sparkSession):
        ngrams = stored(_count_ngrams(texts, order, parts, common, codes), "ngram-counts")
    return NgramModel(ngrams, parts, order, total, distinct, common, codes)


def score_texts(docs: DataFrame, model: NgramModel, *, text: str = "text") -> DataFrame:
    """Replace ``text`` by token counts and log10-probabilities; other columns stay.

    New columns: ``n_tokens``; ``n_known`` (tokens that the training texts hold);
    ``train_tokens``; ``base_score`` (single tokens with 0.5 added to every count and to one
    unknown token) and ``score`` (the backoff model). A null or empty text has one token, the
    end. Earlier columns of these names are replaced. With no training texts both scores
    count every token as the unknown one, at probability 1.
    """
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c not in (*new, text)]
    parts, order, total, distinct = model.parts, model.order, model.tokens, model.distinct
    common, codes = model.common, model.codes

    def encode(batches):
        blocks = _coded_blocks(batches, text, common, codes)
        for k, (symbols, lengths, rows) in enumerate(blocks):
            table = pa.Table.from_batches(rows).select(kept).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([(TaskContext.get().partitionId() << 32) + k], pa.int64()),
                "size": pa.array([len(symbols)], pa.int32()),
                "texts": pa.array([len(lengths)], pa.int32()),
                "symbols": pa.array([_packed(symbols)], pa.binary()),
                "lengths": pa.array([_small(lengths)], pa.binary()),
                "columns": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
            })

    def block_ngrams(row):
        lengths = _unpacked(row["lengths"], row["texts"]).astype(np.int64)
        return lengths, _ngrams(_unpacked(row["symbols"], row["size"]), lengths, order)

    def ask(turn):
        def questions(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    found = [f[1] for f in block_ngrams(row)[1]]
                    ids = np.concatenate([ids[_part_of(ids, parts) % TURNS == turn] for ids in found])
                    ids.sort()
                    yield from _part_rows(row["block"], parts, ids[_run_starts(ids)])

        return questions

    def answer(batches):
        for part, rows in _groups(batches, "part"):
            known = [r for r in rows if r["counts"] is not None]
            if known:
                ids, counts, followers, _, _ = _added_up(known)
            for row in rows:
                if row["counts"] is not None:
                    continue
                found = np.zeros((2, row["size"]), dtype=np.int64)
                if known:
                    asked = _unpacked(row["ids"], row["size"])
                    at = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
                    found[:] = np.where(ids[at] == asked, (counts[at], followers[at]), 0)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": row["block"], "size": row["size"],
                    "counts": _small(found[0]), "followers": _small(found[1]),
                }], schema=_PART_ARROW)

    def add_up(batches):
        for _, rows in _groups(batches, "block"):
            own = next(r for r in rows if r["symbols"] is not None)
            answers = sorted((r for r in rows if r["symbols"] is None), key=lambda r: r["part"])
            lengths, found = block_ngrams(own)
            ids = np.concatenate([f[1] for f in found])
            found = [f[0] for f in found]
            by_id = np.argsort(ids)
            ids = ids[by_id]
            first = _run_starts(ids)
            places = _dealt(ids[first], parts)[0]
            times = np.diff(np.append(first, len(ids)))
            values = []
            for name in ("counts", "followers"):
                value = np.empty(len(first), dtype=np.int64)
                value[places] = np.concatenate([_unpacked(r[name], r["size"]).astype(np.int64) for r in answers])
                spread = np.empty(len(ids), dtype=np.int64)
                spread[by_id] = np.repeat(value, times)
                values.append(np.split(spread, np.cumsum([len(f) for f in found])[:-1]))
            del ids, by_id, spread, places
            counts, followers = values
            words = counts[0]
            unknown = DISCOUNT * distinct / total if total else 1.0
            chance = np.where(words > 0, (words - DISCOUNT) / max(total, 1), unknown)
            for n in range(2, order + 1):
                starts, last = found[n - 1], found[n - 1] + n - 1
                context = np.searchsorted(found[n - 2], starts)
                seen, types = counts[n - 2][context], followers[n - 2][context]
                longer = np.maximum(counts[n - 1] - DISCOUNT, 0.0) + DISCOUNT * types * chance[last]
                chance[last] = np.where(seen > 0, longer / np.maximum(seen, 1), chance[last])
            begins = np.cumsum(lengths) - lengths
            base = np.log10((words + 0.5) / (total + 0.5 * (distinct + 1)))
            table = pa.ipc.open_stream(own["columns"]).read_all()
            columns = {
                "n_tokens": lengths,
                "n_known": np.add.reduceat((words > 0).astype(np.int64), begins),
                "train_tokens": np.full(len(lengths), total, dtype=np.int64),
                "base_score": np.add.reduceat(base, begins),
                "score": np.add.reduceat(np.log10(chance), begins),
            }
            arrays = [*table.columns, *(pa.array(column) for column in columns.values())]
            table = pa.Table.from_arrays(arrays, names=[*kept, *columns])
            yield from table.to_batches()

    block_schema = "block long, size int, texts int, symbols binary, lengths binary, columns binary"
    blocks = stored(docs.select(*kept, text).mapInArrow(encode, block_schema), "coded-texts")
    in_blocks = blocks
    for turn in range(TURNS):
        with _lean_writes(docs.sparkSession):
            asked = blocks.mapInArrow(ask(turn), _PART_SCHEMA)
            in_parts = model.ngrams.where(F.col("part") % TURNS == turn).unionByName(asked)
            answers = in_parts.repartition("part").sortWithinPartitions("part").mapInArrow(answer, _PART_SCHEMA)
            answers = stored(answers.select("block", "part", "size", "counts", "followers"), "ngram-answers")
        in_blocks = in_blocks.unionByName(answers, allowMissingColumns=True)
    in_blocks = in_blocks.repartition("block").sortWithinPartitions("block")
    schema = docs.select(*kept).schema.add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long")
    return in_blocks.mapInArrow(add_up, schema.add("base_score", "double").add("score", "double"))

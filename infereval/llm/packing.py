"""Fixed-length token sequences from whole documents, packed while streaming.

Each task keeps a fixed number of open windows. A document goes whole into the open window that
it leaves fullest; if none has room, the fullest window is topped up with the document's head and
emitted, and the rest is placed again. Documents longer than a window fill windows of their own
first. When a task's rows end, its leftover windows are merged into full ones, and the last
remainder is cut into lengths that are powers of two, which need no padding. So no sequence is
padded, memory does not grow with the input, and few documents are cut.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

LENGTH = 2048
OPEN_WINDOWS = 64
END_ID = 1
#: Words in unusual scripts, and parts of all others, whose ids a Python worker remembers.
REMEMBERED_WORDS = 1 << 18
REMEMBERED_PARTS = 1 << 18
#: Bytes of texts whose words are looked up together.
LEARNED_AT_ONCE = 1 << 22
#: Words that are Python strings at the same time while they are cut.
CUT_AT_ONCE = 1 << 13

#: Words of ASCII signs and Latin letters, and the parts that the vocabulary cuts them into.
_PLAIN = "^[!-~À-ÖØ-öø-ÿ]+$"
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\na-z0-9ß-öø-ÿ]+|\n")

#: A piece of a document: its index in the batch's order, start, length.
Piece = tuple[int, int, int]


def _binary(lengths: np.ndarray, data: bytes | pa.Buffer | None) -> pa.LargeBinaryArray:
    """Values of the given lengths, which follow each other in ``data``."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data or b"")])


def _joined(values: pa.LargeBinaryArray, codes: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """For each run ``codes[bounds[i]:bounds[i + 1]]``, the values with these numbers as one."""
    every = values.take(pa.array(codes))
    ends = np.append(0, np.cumsum(pc.binary_length(every).to_numpy()))
    return _binary(np.diff(ends[bounds]), every.buffers()[2])


class Memory:
    """Ids of words; the ``size`` words met last are remembered, ``encode`` gives those of all others."""

    def __init__(self, size: int, encode: Callable[[pa.Array], pa.LargeBinaryArray]):
        self.size, self.encode = size, encode
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def look_up(self, words: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each of these distinct words."""
        at = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        new = at < 0
        older = np.ones(len(self.words), dtype=bool)
        older[at[~new]] = False
        at[new] = len(self.words) + np.arange(new.sum())
        learned = [self.encode(words.filter(pa.array(new)))] if new.any() else []
        ids = pa.concat_arrays([self.ids, *learned]).take(pa.array(at))
        older = pa.array(np.flatnonzero(older)[: max(0, self.size - len(words))])
        self.words = pa.concat_arrays([words, self.words.take(older)])[: self.size]
        self.ids = pa.concat_arrays([ids, self.ids.take(older)])[: self.size]
        return ids


class WordTokenizer:
    """Token ids of whole texts, with the tokenizer seeing most parts of words only once.

    Fits byte-level vocabularies that ignore case and cut text at white space and into contractions, runs
    of letters, single digits and runs of other signs: a text's ids are then those of its parts in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.part_tokenizer = Tokenizer(self.tokenizer.model)  # parts are lower-cased and cut already
        self.part_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.words = Memory(REMEMBERED_WORDS, self._encode_words)
        self.parts = Memory(REMEMBERED_PARTS, self._encode_parts)

    def ids(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        waiting: list[bytes] = []
        size = 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size > LEARNED_AT_ONCE:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        column = pa.array(texts, pa.large_binary()).view(pa.large_string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(column))
        coded = words.values.dictionary_encode()
        ids = _joined(self._ids_of(coded.dictionary), coded.indices.to_numpy(), words.offsets.to_numpy())
        found = ids.to_pylist()
        del column, words, coded, ids
        pa.default_memory_pool().release_unused()  # workers are reused: return what these texts took
        return found

    def _ids_of(self, words: pa.Array) -> pa.LargeBinaryArray:
        plain = pc.and_not(
            pc.match_substring_regex(words, _PLAIN), pc.match_substring(words, "<|")  # which may begin a special token
        )
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ids = [self._ids_of_plain(words.filter(plain)), self.words.look_up(words.filter(pc.invert(plain)))]
        return pa.concat_arrays(ids).take(pa.array(place))

    def _ids_of_plain(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Cut many words at once; a line feed before each keeps them apart and is the first part found."""
        cut = [pa.array([], pa.large_string())]
        for first in range(0, len(words), CUT_AT_ONCE):
            joined = "\n".join(["", *words.slice(first, CUT_AT_ONCE).to_pylist()]).lower()
            cut.append(pa.array(_PARTS.findall(joined), pa.large_string()))
        found = pa.concat_arrays(cut).dictionary_encode()
        codes = found.indices.to_numpy()
        begins = np.flatnonzero(codes == 0) - np.arange(len(words))
        return _joined(self.parts.look_up(found.dictionary[1:]), codes[codes > 0] - 1, np.append(begins, len(codes) - len(words)))

    def _encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode a few hundred words at a time: what the tokenizer returns is many times larger than their ids."""
        ids: list[bytes] = []
        for first in range(0, len(words), 256):
            group = words.slice(first, 256).view(pa.large_binary()).to_pylist()
            encoded = self.tokenizer.encode_batch([word.decode("utf-8", "replace") for word in group], add_special_tokens=False)
            ids += [np.array(found.ids, dtype="<u4").tobytes() for found in encoded]
        return pa.array(ids, pa.large_binary())

    def _encode_parts(self, parts: pa.Array) -> pa.LargeBinaryArray:
        """Encode a few hundred parts at a time as one text, where each is a word of its own."""
        lengths, data = [np.zeros(0, dtype=np.int64)], []
        for first in range(0, len(parts), 256):
            group = parts[first : first + 256].to_pylist()
            found = self.part_tokenizer.encode(" ".join(group), add_special_tokens=False)
            lengths.append(4 * np.bincount(found.word_ids, minlength=len(group)))
            data.append(np.array(found.ids, dtype="<u4").tobytes())
        return _binary(np.concatenate(lengths), b"".join(data))


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so later tasks start with the words of earlier ones."""
    return WordTokenizer(path)


class WindowPacker:
    """Online packing of documents, given by their lengths, into windows of ``length`` tokens.

    ``add`` and ``finish`` yield complete sequences as lists of pieces; every token of every
    document is in exactly one piece.
    """

    def __init__(self, length: int = LENGTH, open_windows: int = OPEN_WINDOWS):
        self.length, self.limit = length, open_windows
        self.open: list[tuple[int, int, list[Piece]]] = []  # (room, serial, pieces), least room first
        self.serial = 0

    def _keep(self, room: int, pieces: list[Piece]) -> None:
        self.serial += 1
        insort(self.open, (room, self.serial, pieces))

    def add(self, document: int, size: int) -> Iterator[list[Piece]]:
        start = 0
        while size - start >= self.length:
            yield [(document, start, self.length)]
            start += self.length
        while start < size:
            rest = size - start
            fit = bisect_left(self.open, (rest, 0, []))
            if fit < len(self.open):
                room, _, pieces = self.open.pop(fit)
                pieces.append((document, start, rest))
                start = size
                if room == rest:
                    yield pieces
                else:
                    self._keep(room - rest, pieces)
            elif len(self.open) < self.limit:
                self._keep(self.length - rest, [(document, start, rest)])
                start = size
            else:
                room, _, pieces = self.open.pop(0)
                pieces.append((document, start, room))
                start += room
                yield pieces

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what is still open: full windows, then lengths that are powers of two."""
        pieces = [piece for _, _, window in reversed(self.open) for piece in window]
        left = sum(size for _, _, size in pieces)
        self.open = []
        while left:
            want = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= want
            sequence = []
            while want:
                document, start, size = pieces.pop(0)
                taken = min(size, want)
                sequence.append((document, start, taken))
                want -= taken
                if taken < size:
                    pieces.insert(0, (document, start + taken, size - taken))
            yield sequence


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, key: str = "doc_id", text: str = "text",
    length: int = LENGTH, open_windows: int = OPEN_WINDOWS, end_id: int = END_ID,
) -> DataFrame:
    """One row per piece of a document: where it stands in its document and in its sequence.

    Columns: ``key``; ``start`` and ``length`` in the document's ids, which end with ``end_id``;
    ``ids_crc32`` of the piece's ids as little-endian unsigned 32-bit integers; ``doc_tokens``;
    ``sequence_id``; ``offset`` in the sequence. A null text counts as empty, which leaves the end
    id alone; rows that repeat a key are packed each on its own. Other columns are not read.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def pack(batches):
        tokenizer = shared_tokenizer(tokenizer_path)
        packer = WindowPacker(length, open_windows)
        end = np.array([end_id], dtype="<u4").tobytes()
        first_sequence = TaskContext.get().partitionId() << 33
        sequences, serial = 0, 0
        waiting: dict[int, list] = {}  # serial -> [key, ids, tokens not yet in a sequence]
        rows: list[tuple] = []

        def emit(sequence):
            nonlocal sequences
            offset = 0
            for document, start, size in sequence:
                entry = waiting[document]
                crc = zlib.crc32(entry[1][4 * start : 4 * (start + size)])
                rows.append((entry[0], start, size, crc, len(entry[1]) // 4, first_sequence + sequences, offset))
                offset += size
                entry[2] -= size
                if not entry[2]:
                    del waiting[document]
            sequences += 1

        def flush():
            columns = list(zip(*rows)) or [[]] * len(schema_names)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [key_arrow, *[pa.int64()] * 6])], names=schema_names
            )

        key_arrow = None
        for batch in batches:
            key_arrow = batch.schema.field(key).type
            texts = (value.as_py() or b"" for value in batch.column(text).cast(pa.large_binary()))
            for name, found in zip(batch.column(key).to_pylist(), tokenizer.ids(texts)):
                ids = found + end
                waiting[serial] = [name, ids, len(ids) // 4]
                for sequence in packer.add(serial, len(ids) // 4):
                    emit(sequence)
                serial += 1
            yield flush()
        if key_arrow is not None:
            for sequence in packer.finish():
                emit(sequence)
            yield flush()

    schema_names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = f"`{key}` {key_type}, " + ", ".join(f"{n} long" for n in schema_names[1:])
    return docs.select(key, text).mapInArrow(pack, schema)

"""Pack tokenised documents into training windows by minimum bin slack.

A document longer than a window fills whole windows first. What is left of each document
goes to a pool, and each further window takes the longest rest plus those rests whose
lengths add up closest to the window: a subset sum over the multiset of lengths, computed
on one bitset per step and traced back to how many rests of each length it uses.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from skyweave.llm.text import BYTES, SPACED, Texts, blocks

#: Pieces of text whose ids a process remembers; beyond that it goes on with those in use.
REMEMBERED_PIECES = 300_000
#: Rests are packed as soon as this many windows could be filled from the pool.
POOL_WINDOWS = 256


_ALNUM = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A))
#: White space, letters and digits, punctuation; 3: what may belong to either neighbour.
_KIND = np.select([~SPACED, _ALNUM, (BYTES < 0x80) & (BYTES != 0x27)], [0, 1, 2], 3).astype(np.uint8)


class WordTokenizer:
    """Ids of whole texts, for tokenizers that ignore case, drop white space and part words from punctuation.

    Such a tokenizer never joins anything across these places, so a text may be cut there.
    Each different piece is tokenised once and its ids are remembered, as little-endian bytes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._ids: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> list[bytes]:
        texts = Texts(column, lower=True)
        pieces, per_text = self._pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self._ids]
        self._ids.update(zip(new, self._tokenise(new), strict=True))
        found = [self._ids[piece] for piece in distinct]
        if len(self._ids) > REMEMBERED_PIECES:
            self._ids = dict(zip(distinct, found, strict=True))  # those in use now

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, codes = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        ends = np.cumsum(sizes[codes])
        at = np.repeat(starts[codes] - ends + sizes[codes], sizes[codes]) + np.arange(ends[-1] if len(ends) else 0)
        ids = np.frombuffer(b"".join(found), "<u4")[at].tobytes()
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])].tolist()
        return [ids[4 * start:4 * end] for start, end in pairwise(cuts)]

    @staticmethod
    def _pieces(texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """All pieces in order, and how many of them each text has."""
        kind = _KIND[texts.data]
        first = kind > 0
        first[1:] &= (kind[1:] != kind[:-1]) & ((kind[:-1] == 0) | (kind[1:] + kind[:-1] == 3))
        begins = texts.offsets[:-1][texts.sizes > 0]
        first[begins] = kind[begins] > 0
        starts = np.flatnonzero(first)
        letters = np.concatenate([[0], np.cumsum(kind > 0)])
        offsets = np.append(letters[starts], letters[-1]).astype(np.int64)
        data = np.ascontiguousarray(texts.data[kind > 0])
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pieces, texts.per_text(starts)

    def _tokenise(self, pieces: list[bytes], together: int = 500) -> Iterator[bytes]:
        """Ids of single pieces, which are cheaper to get for a line of them at a time."""
        lines = [[piece.decode() for piece in pieces[k:k + together]] for k in range(0, len(pieces), together)]
        found = self._tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)
        for line, encoding in zip(lines, found, strict=True):
            sizes = np.fromiter(map(len, line), np.int64, len(line))
            starts = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding))
            cuts = [*np.searchsorted(starts, np.cumsum(sizes + 1) - sizes - 1).tolist(), len(encoding)]
            ids = np.array(encoding.ids, "<u4").tobytes()
            yield from (ids[4 * start:4 * end] for start, end in pairwise(cuts))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each process, so that later tasks know the pieces of earlier ones."""
    return WordTokenizer(path)


def fullest(counts: dict[int, int], target: int) -> dict[int, int]:
    """How many items of each length make the largest sum up to `target`.

    Bit s of `reached` says that some choice so far adds up to s. Lengths come in groups of
    1, 2, 4, ... items, so a length costs as many steps as its count has binary digits.
    """
    reached, limit, steps = 1, (1 << (target + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], target // length), 1
        while left > 0 and not reached >> target & 1:
            take = min(group, left)
            steps.append((length, take, reached))
            reached = (reached | reached << length * take) & limit
            left, group = left - take, group * 2
        if reached >> target & 1:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class Packer:
    """Windows of one task. A piece is (document row, start, length); a window is a list of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rests: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def add(self, document: object, tokens: int) -> Iterator[list[tuple]]:
        whole = tokens - tokens % self.capacity
        for start in range(0, whole, self.capacity):
            yield [(document, start, self.capacity)]
        if tokens > whole:
            self.rests[tokens - whole].append((document, whole, tokens - whole))
            self.waiting += tokens - whole

    def window(self) -> list[tuple]:
        longest = max(self.rests)
        counts = {length: len(rests) - (length == longest) for length, rests in self.rests.items()}
        chosen = fullest({k: n for k, n in counts.items() if n and k <= self.capacity - longest}, self.capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        pieces = [self._take(length) for length, n in chosen.items() for _ in range(n)]
        slack = self.capacity - sum(length for _, _, length in pieces)
        if slack and self.rests:  # no choice fills the window, so a rest longer than the slack is cut
            document, start, length = self._take(max(self.rests))
            pieces.append((document, start, slack))
            self.rests[length - slack].append((document, start + slack, length - slack))
            self.waiting += length - slack
        return pieces

    def _take(self, length: int) -> tuple:
        piece = self.rests[length].pop()
        if not self.rests[length]:
            del self.rests[length]
        self.waiting -= length
        return piece

    def full(self) -> Iterator[list[tuple]]:
        """Windows for as long as the pool leaves a good choice."""
        if self.waiting > POOL_WINDOWS * self.capacity:
            while self.waiting > POOL_WINDOWS * self.capacity // 4:
                yield self.window()

    def rest(self) -> Iterator[list[tuple]]:
        while self.rests:
            pieces = self.window()
            yield from [pieces] if self.rests else powers_of_two(pieces)


def powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Cut a last, partly filled window into sequences whose lengths are powers of two."""
    total, pieces = sum(length for _, _, length in pieces), pieces[::-1]
    while total:
        room, sequence = 1 << (total.bit_length() - 1), []
        total -= room
        while room:
            document, start, length = pieces.pop()
            sequence.append((document, start, min(length, room)))
            if length > room:
                pieces.append((document, start + room, length - room))
            room -= sequence[-1][2]
        yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 4096, end: int = 2) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most `capacity` tokens.

    One row for each piece: `doc_id`, `start` in its document, `length`, its `ids` as
    little-endian 32-bit numbers, `doc_tokens`, `sequence_id` and `offset` in the sequence.
    Where no choice of rests fills a window, one more is cut to fit. Every document ends with the id `end`, so a null or empty text has that id alone. Only the
    last windows of a task aren't full; they are cut at powers of two and need no padding.
    Each task packs what it reads, so nothing is shuffled. `tokenizer` is a file that all
    executors have; see `WordTokenizer` for its kind. Repeated rows are packed as often as they occur.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([source.schema["doc_id"], *(
        T.StructField(name, kind) for name, kind in (
            ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()),
            ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())))])
    last = np.array([end], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, sequence = word_tokenizer(tokenizer), Packer(capacity), TaskContext.get().partitionId() << 40
        kind = None

        def rows(windows: Iterator[list[tuple]]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for (key, ids), start, length in pieces:
                    yield key, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence, offset
                    offset += length
                sequence += 1

        def record_batches(windows: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            made = rows(windows)
            while part := list(islice(made, 2000)):
                kinds = (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*part, strict=True), kinds, strict=True)], schema.names)

        def filled(block: pa.RecordBatch) -> Iterator[list[tuple]]:
            for key, ids in zip(block.column(0).to_pylist(), words.encode(block.column(1)), strict=True):
                yield from packer.add((key, ids + last), len(ids) // 4 + 1)
            yield from packer.full()

        for batch in batches:
            kind = batch.schema.field(0).type
            for block in blocks(batch, 1):
                yield from record_batches(filled(block))
        yield from record_batches(packer.rest())

    return source.mapInArrow(pack, schema)


def pack_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The packed pieces with a CRC-32 in place of their ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

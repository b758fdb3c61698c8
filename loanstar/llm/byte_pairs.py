"""Byte-level BPE encoding and decoding with a given vocabulary.

The distinct pieces of a chunk of texts are encoded together: pieces of equal
length form a matrix of token ids, and in each round every row merges its
leftmost pair of lowest rank.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from .frames import text_chunks
from .vocabulary import HashTable, read_ranks, vocabulary_path

# The split pattern that belongs to the vocabulary: contractions, words, numbers
# and signs with a space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int64).max
# Longer pieces (rare: words have no such length) merge by a heap, as rounds cost their length squared.
MATRIX_BYTES = 64
TASK_BYTES = 80_000_000  # memory for the encoded pieces that a task remembers; it starts afresh beyond
# An encoder that remembers more goes with its task: an executor has more Python workers than cores, and all would
# keep theirs while they do other work.
KEPT_BYTES = 20_000_000
PIECE_BYTES = 150  # what a remembered piece takes besides its letters and ids, about


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        keys, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    keys.append(a << 32 | b)
                    merged.append(rank)
        self.pairs = HashTable(np.array(keys, np.uint64), np.array(merged, np.int64))
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merged token, which is its id too."""
        found = self.pairs.get((left << 32 | right).astype(np.uint64))
        return np.where(found < 0, NONE, found)

    def merge_rows(self, ids: np.ndarray) -> list[np.ndarray]:
        """Merge every row of a matrix of byte tokens to its end."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(ids)
        rows = np.arange(len(ids))
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            width = ids.shape[1]
            best = ranks.argmin(1) if width > 1 else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), best] if width > 1 else np.full(len(rows), NONE)
            done = lowest == NONE
            for row, row_ids in zip(rows[done].tolist(), ids[done]):
                out[row] = row_ids
            rows, ids, ranks, best, lowest = rows[~done], ids[~done], ranks[~done], best[~done], lowest[~done]
            if not len(rows):
                break
            # Every row loses one token, so the rest closes up to a narrower matrix.
            at = np.arange(len(rows))
            ids[at, best] = lowest
            keep = np.ones(ids.shape, bool)
            keep[at, best + 1] = False
            ids = ids[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[at, best] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            before, after = np.flatnonzero(best > 0), np.flatnonzero(best < width - 2)
            ranks[before, best[before] - 1] = self._rank(ids[before, best[before] - 1], ids[before, best[before]])
            ranks[after, best[after]] = self._rank(ids[after, best[after]], ids[after, best[after] + 1])
        return out

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with the pairs in a heap."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        following, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and following[i] < len(parts):
                joined = parts[i] + parts[following[i]]
                if joined in self.ranks:
                    heapq.heappush(heap, (self.ranks[joined], i, joined))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = following[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != joined:
                continue  # one of the two has merged since
            parts[i], parts[j] = joined, None
            following[i] = following[j]
            if following[i] < len(parts):
                before[following[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[p] for p in parts if p is not None], np.int64)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before."""
        if self.known_bytes > TASK_BYTES:
            self.known.clear()
            self.known_bytes = 0
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            if piece not in self.known:
                data = piece.encode()
                self.known_bytes += PIECE_BYTES + 5 * len(data)  # an id of four bytes for each byte at most
                if data in self.ranks:
                    self.known[piece] = self.ranks[data].to_bytes(4, "little")
                elif len(data) > MATRIX_BYTES:
                    self.known[piece] = self.merge_long(data).astype("<u4").tobytes()
                else:
                    by_length.setdefault(len(data), []).append((piece, data))
        for length, rows in by_length.items():
            table = np.frombuffer(b"".join(data for _, data in rows), np.uint8).reshape(-1, length)
            for (piece, _), ids in zip(rows, self.merge_rows(self.of_byte[table])):
                self.known[piece] = ids.astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.pattern.findall(text) for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_coders: dict[str, BytePairs] = {}


def _kept_coder(vocabulary: str, ranks: Broadcast) -> BytePairs:
    """The encoder that a Python worker keeps from task to task, with the pieces that it knows if they take little memory."""
    if vocabulary not in _coders:
        _coders.clear()
        _coders[vocabulary] = BytePairs(ranks.value)
    return _coders[vocabulary]


def _drop_large_coders() -> None:
    """Called at the end of a task, so that a worker gives back what it would hold through other work."""
    if any(coder.known_bytes > KEPT_BYTES for coder in _coders.values()):
        _coders.clear()


def encode_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every whole ``text`` of ``docs`` without special tokens.

    Returns the rows and columns of ``docs`` with ``token_ids`` (binary:
    little-endian unsigned 32-bit integers) and ``n_tokens``; columns of these
    names are replaced. A null or empty text has no tokens. ``ranks_path`` is a
    rank file of a byte-level vocabulary, by default the multilingual one in
    the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path or vocabulary_path()))
    vocabulary = uuid.uuid4().hex
    columns = [c for c in docs.columns if c not in ("token_ids", "n_tokens")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _kept_coder(vocabulary, ranks)
        try:
            for rows, texts in text_chunks(batches):
                ids = coder.encode([t.decode("utf-8", "replace") for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in columns), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())],
                    [*columns, "token_ids", "n_tokens"],
                )
        finally:
            _drop_large_coders()

    return docs.select(*columns).mapInArrow(run, _with(docs, columns, "token_ids binary, n_tokens long"))


def decode_tokens(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The inverse of :func:`encode_tokens`: adds ``decoded`` (binary), the bytes that ``token_ids`` stand for; null stays null."""
    spark = encoded.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path or vocabulary_path()))
    columns = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        for rows in batches:
            data = [
                None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                for ids in rows.column("token_ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), pa.array(data, pa.binary())], [*columns, "decoded"])

    return encoded.select(*columns).mapInArrow(run, _with(encoded, columns, "decoded binary"))


def _with(df: DataFrame, columns: list[str], more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*columns).schema), more])

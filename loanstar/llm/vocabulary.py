"""Public subword vocabularies in rank-file form, and vectorised look-ups in them."""

from __future__ import annotations

import base64
import os

import numpy as np
from pyspark.sql import SparkSession

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines, on any file system that Spark reads.

    A vocabulary has a fixed size (tens of thousands of tokens) whatever the corpus.
    """
    if "://" not in path:
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines]
    else:
        pairs = [row.value.encode().split() for row in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, pairs)}


class HashTable:
    """64-bit keys to numbers, looked up for whole arrays at once by open addressing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(4 * len(keys)).bit_length())
        slot = self._slot(keys)
        order = np.argsort(slot, kind="stable")
        slot, step = slot[order], np.arange(len(keys))
        # In the order of their slots, each key takes the first place that is free.
        place = np.maximum.accumulate(slot - step) + step
        self.probes = int((place - slot).max(initial=0)) + 1
        self.keys = np.zeros((1 << self.bits) + self.probes, np.uint64)
        self.values = np.full(len(self.keys), -1, np.int64)
        self.keys[place], self.values[place] = keys[order], values[order]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1, in the shape of ``keys``."""
        shape, keys = keys.shape, keys.ravel()
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], -1)
        open_ = np.flatnonzero((out < 0) & (self.values[slot] >= 0))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot[open_] += 1
            at = slot[open_]
            out[open_] = np.where(self.keys[at] == keys[open_], self.values[at], -1)
            open_ = open_[(out[open_] < 0) & (self.values[at] >= 0)]
        return out.reshape(shape)

"""Packing tokenised documents into sequences of a fixed length.

Only the lengths decide how well documents fit together, and there are no more
lengths than places in a sequence. So the plan is made over the histogram of
lengths: longest first, all documents of a length go at once into the sequences
with the least room that holds them. Documents then take the planned places by
their rank among those of their length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from loanstar.session import new_output_dir

from .frames import text_chunks

WORD_VOCABULARY = "word_bpe_49k.json"
KEPT_WORDS = 400_000  # beyond twice as many, words that weren't met lately are forgotten
LINE_WORDS = 200
LETTERS = "".join(c for c in map(chr, range(97, 256)) if c.islower() and c not in "ªµº")
CAPITALS = "".join(c for c in map(chr, range(65, 377)) if c not in LETTERS and c.lower() in LETTERS)


def _letter_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """``tokenizer`` for words of ``LETTERS`` alone, without the rules that leave these as they are.

    None unless it is one that lower-cases, keeps letters together and marks the end of a word in its last token.
    """
    normalizer, splitter, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
    if not (normalizer and splitter and getattr(model, "end_of_word_suffix", None)):
        return None
    to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
    if normalizer.normalize_str(CAPITALS + LETTERS) != CAPITALS.lower() + LETTERS or splitter.pre_tokenize_str(LETTERS) != to_bytes.pre_tokenize_str(LETTERS):
        return None
    letters = Tokenizer(model)
    letters.pre_tokenizer = Sequence([WhitespaceSplit(), to_bytes])
    return letters


class WordTokens:
    """Token ids of texts, each word encoded when it is first met.

    For vocabularies whose tokens never cross white space.
    """

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.letters = _letter_tokenizer(self.tokenizer)
        self.is_word = re.compile(f"[{LETTERS}]+").fullmatch if self.letters else lambda word: None
        if self.letters:
            vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.recent: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of ``LETTERS``, many in a line."""
        lines = [" ".join(words[k : k + LINE_WORDS]) for k in range(0, len(words), LINE_WORDS)]
        ids = np.array([i for coded in self.letters.encode_batch_fast(lines, add_special_tokens=False) for i in coded.ids], "<u4")
        at = [0, *((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()]
        data = ids.tobytes()
        return (data[a:b] for a, b in zip(at, at[1:]))

    def _fold(self, text: str) -> str:
        """``text`` in lower case if the vocabulary has no other and all its letters have a simple one, so that fewer words differ."""
        if self.letters:
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return text
            return text.lower()
        return text

    def _learn(self, words: set[str]) -> None:
        recent, older = self.recent, self.older
        # A word in capitals or with signs that close it has the ids of its letters and those of the signs.
        parts, new, other = [], {}, {}
        for word in words:
            if word in older:
                recent[word] = older[word]
                continue
            if self.is_word(word):
                new[word] = None
                continue
            bare = word.rstrip(punctuation)
            letters = bare.lower()
            if self.is_word(letters):
                sign = word[len(bare) :]
                if letters not in recent:
                    if letters in older:
                        recent[letters] = older[letters]
                    else:
                        new[letters] = None
                if sign not in recent:
                    other[sign] = None
                if letters != word:
                    parts.append((word, letters, sign))
            else:
                other[word] = None
        if new:
            recent.update(zip(new, self._encode_words(list(new)), strict=True))
        coded = self.tokenizer.encode_batch_fast(list(other), add_special_tokens=False)
        recent.update(zip(other, (np.array(c.ids, "<u4").tobytes() for c in coded)))
        for word, letters, sign in parts:
            recent[word] = recent[letters] + recent[sign]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.recent) > KEPT_WORDS:
            self.older, self.recent = self.recent, {"": b""}
        split = pc.split_pattern(pa.array([self._fold(text).replace("\n", " ") for text in texts], pa.large_string()), " ")
        # Python sees a word once for all these texts; its ids are then copied to each place by number.
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn(set(distinct).difference(self.recent))
        codes = [self.recent[word] for word in distinct]
        sizes = np.array([len(code) // 4 for code in codes], np.int64)
        starts = np.cumsum(sizes) - sizes
        at = words.indices.to_numpy()
        n = sizes[at]
        ends = np.append(0, np.cumsum(n))
        ids = np.frombuffer(b"".join(codes), "<u4")[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], n)]
        bounds = ends[split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _word_tokens(description: str) -> WordTokens:
    """Kept by a Python worker from task to task, with the words that it knows."""
    return WordTokens(description)


def plan_sequences(counts: dict[int, int], size: int) -> np.ndarray:
    """Best-fit places for ``counts[length]`` documents of each length up to ``size``.

    Rows are (length, rank, per, sequence, offset): the documents of a length
    from ``rank`` on go to ``sequence`` and those after it, ``per`` to each, the
    first at ``offset``. There are a few rows for each length, however many
    documents there are: sequences that are filled alike stay together, and
    their room halves at least whenever they are filled further.
    """
    alike: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by room: first sequence and number
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, room = 0, counts[length], length
        while left:
            while room <= size and not alike[room]:
                room += 1
            if room > size:
                room = size
                number = -(-left // (size // length))
                alike[size].append((sequences, number))
                sequences += number
            first, number = alike[room].pop()
            per = room // length
            used = min(number, -(-left // per))
            taken = min(left, used * per)
            plan.append((length, rank, per, first, size - room))
            full, rest = divmod(taken, per)
            if full:
                alike[room - per * length].append((first, full))
            if rest:
                alike[room - rest * length].append((first + full, 1))
            if used < number:
                alike[room].append((first + used, number - used))
            rank += taken
            left -= taken
    return np.array(plan, np.int64).reshape(-1, 5)


def _cut_texts(description: str, end_id: int, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        coder, task = _word_tokens(description), TaskContext.get().partitionId()
        end, met = np.array([end_id], "<u4").tobytes(), [0] * (size + 1)
        for rows, texts in text_chunks(batches):
            source, piece, length, rank, ids = [], [], [], [], []
            for i, coded in enumerate(coder.encode([t.decode("utf-8", "replace") for t in texts])):
                coded += end
                for k, start in enumerate(range(0, len(coded), 4 * size)):
                    part = coded[start : start + 4 * size]
                    n = len(part) // 4
                    source.append(i)
                    piece.append(k)
                    length.append(n)
                    rank.append(met[n])
                    ids.append(part)
                    met[n] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(source, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(length, pa.int32()),
                    pa.array(ids, pa.binary()),
                    pa.array([task] * len(piece), pa.int32()),
                    pa.array(rank, pa.int64()),
                ],
                ["doc_id", "piece", "length", "token_ids", "task", "rank"],
            )

    return run


def read_description(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON description, from any file system that Spark reads; its size doesn't depend on the corpus."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def pack_documents(docs: DataFrame, size: int = 2048, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Tokenise every whole ``text`` of ``docs`` and pack it into sequences of at most ``size`` tokens.

    A document is its token ids and ``end_id``. Only a document longer than
    ``size`` is cut, into pieces of that length and a rest. Returns a row per
    piece: ``doc_id``, ``piece`` (from 0), ``length``, ``token_ids`` (binary:
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, its
    place in the sequence; places have no gaps. A null or empty text is
    ``end_id`` alone. Rows that share a doc_id, have none or are equal are
    documents of their own. Other columns are ignored, whatever their names. An
    empty table gives no sequence. ``tokenizer_path`` is a tokenizer's JSON
    description, by default the vocabulary of lower-case words in the folder
    TOKENIZER_DIR; its tokens must not cross white space.
    """
    spark = docs.sparkSession
    description = read_description(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    # Written, so that a lost executor can't change which document has which rank.
    path = new_output_dir(spark, "pieces")
    docs.select("doc_id", "text").mapInArrow(
        _cut_texts(description, end_id, size), f"doc_id {id_type}, piece int, length int, token_ids binary, task int, rank long"
    ).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    # A rank among all documents is the rank within the task after those of the tasks before it.
    counts = pieces.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins_path = new_output_dir(spark, "ranks")
    counts.withColumn("begin", F.coalesce(F.sum("count").over(earlier), F.lit(0))).write.parquet(begins_path)
    begins = spark.read.parquet(begins_path)

    histogram = {r["length"]: r["n"] for r in begins.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(histogram, size)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        of, at = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        rows = plan[np.searchsorted((plan[:, 0] << 44) + plan[:, 1], (of << 44) + at, "right") - 1]
        nth = at - rows[:, 1]
        return pd.DataFrame({"sequence_id": rows[:, 3] + nth // rows[:, 2], "offset": rows[:, 4] + nth % rows[:, 2] * of})

    placed = pieces.join(begins.drop("count"), ["task", "length"]).withColumn("place", place("length", F.col("begin") + F.col("rank")))
    return placed.select("doc_id", "piece", "length", "token_ids", "place.sequence_id", "place.offset")

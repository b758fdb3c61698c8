"""Scoring documents with a subword lattice: every way to cut a word into vocabulary pieces counts.

The vocabulary is a public one with its ranks as first weights; the weights are
then fitted to the training documents, for each language by itself. Words met
in training are one piece more, from their start to their end. A word's
probability is the sum over all its segmentations, found by a forward recursion
in log space, and a document's is the sum over the languages it may be in.
Words are scored once for each distinct word of the corpus, not for each
occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import freeze, text_chunks
from .vocabulary import HashTable, read_ranks, vocabulary_path
from .words import scan_words

ROUNDS = 2  # of fitting the weights
COMMON_WORDS = 500_000  # at most so many words are sent to every task (16 bytes each, and 8 for each language)
MOST_LANGUAGES = 6  # languages with weights of their own, largest first; all others share one more set
TASK_WORDS = 500_000  # distinct words that a task gathers before it passes them on
PART = 64  # bytes; a longer word is gone through in steps of this length, which pieces may cross
BATCH_WORDS = 40_000  # words that a task scores at once
PART_BYTES = 200_000  # bytes of equally long words whose lattices are held at once
LONG_BYTES = 4_000_000  # bytes of long words gone through together; fitting holds about 6 bytes for each
_BASE = 0x9E3779B97F4A7C15


class Lattice(NamedTuple):
    pieces: HashTable  # hash of a piece to its number
    log_weights: np.ndarray  # by piece and language
    longest: int  # bytes of the longest piece

    @staticmethod
    def load(ranks: dict[bytes, int], languages: int) -> "Lattice":
        """Pieces weighted by rank, as frequencies fall with it."""
        pieces = sorted(ranks, key=ranks.get)
        keys = np.array([_piece_hash(np.frombuffer(p, np.uint8)[None, :])[0, -1] for p in pieces], np.uint64)
        weights = 1.0 / (np.arange(len(pieces)) + 10.0)
        log_weights = np.repeat(np.log(weights / weights.sum())[:, None], languages, 1)
        return Lattice(HashTable(keys, np.arange(len(pieces))), log_weights, max(map(len, pieces)))

    def _pieces(self, table: np.ndarray, done: int) -> dict[tuple[int, int], np.ndarray]:
        """Piece numbers (or -1) of the parts of words that end after ``done`` bytes, by start and end, where any word has a piece."""
        prefix = np.concatenate((np.zeros((1, len(table)), np.uint64), _piece_hash(table).T))
        powers = np.multiply.accumulate(np.array([1] + [_BASE] * self.longest, np.uint64))
        found = {}
        for end in range(done + 1, len(prefix)):
            first = max(0, end - self.longest)
            pieces = self.pieces.get(prefix[end] - prefix[first:end] * powers[end - first : 0 : -1, None])
            found |= {(first + k, end): pieces[k] for k in np.flatnonzero(pieces.max(1) >= 0).tolist()}
        return found

    def _weights(self) -> np.ndarray:
        """Weights by piece, with a last row for "no piece"."""
        return np.append(self.log_weights, np.full((1, self.log_weights.shape[1]), -np.inf), axis=0).astype(np.float32)

    def _steps(self, width: int) -> list[tuple[int, int, int]]:
        """Where the longest piece that may end in a step begins, and where the step begins and ends."""
        return [(max(0, begin - self.longest), begin, min(width, begin + PART)) for begin in range(0, width, PART)]

    def forward(self, table: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
        """Log probability of all segmentations of each word, by word and language.

        Words shorter than the table is wide have their ``lengths`` given.
        """
        weights, width = self._weights(), table.shape[1]
        lengths = np.full(len(table), width) if lengths is None else lengths
        out = np.empty((len(table), weights.shape[1]))
        known, offset = np.zeros((1, *out.shape), np.float32), np.zeros(out.shape)
        for first, begin, end in self._steps(width):
            pieces = self._pieces(table[:, first:end], begin - first)
            alpha = _forward({span: weights[piece] for span, piece in pieces.items()}, known, end - first)
            here = np.flatnonzero((lengths > begin) & (lengths <= end))
            out[here] = offset[here] + alpha[lengths[here] - first, here]
            if end < width:
                known, offset = _levelled(alpha[-min(self.longest, end) - 1 :], offset)
        return out

    def expected_counts(self, table: np.ndarray, counts: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
        """How often each piece is used, over all segmentations of the words by their probability."""
        width, (row, language) = table.shape[1], np.nonzero(counts)  # most words are met in one language only
        lengths = np.full(len(row), width) if lengths is None else lengths[row]
        counts, weights = counts[row, language], self._weights()

        def look_up(first: int, begin: int, end: int) -> tuple[dict, dict]:
            pieces = {span: piece[row] for span, piece in self._pieces(table[:, first:end], begin - first).items()}
            return pieces, {span: weights[piece, language] for span, piece in pieces.items()}

        known, offset, total = np.zeros((1, len(row)), np.float32), np.zeros(len(row)), np.zeros(len(row))
        gone = []
        for step in self._steps(width):
            first, begin, end = step
            pieces, steps = look_up(*step)
            alpha = _forward(steps, known, end - first)
            here = np.flatnonzero((lengths > begin) & (lengths <= end))
            total[here] = offset[here] + alpha[lengths[here] - first, here]
            gone.append((step, alpha, offset))
            if end < width:
                known, offset = _levelled(alpha[-min(self.longest, end) - 1 :], offset)

        # Back from the ends: ``onward`` has what later steps add to the places that their pieces start from.
        used, onward, after = np.zeros(self.log_weights.size), None, np.zeros(len(row))
        while gone:
            (first, begin, end), alpha, offset = gone.pop()
            if onward is not None:
                pieces, steps = look_up(first, begin, end)
            beta = np.full_like(alpha, -np.inf)
            if onward is not None:
                beta[-len(onward) :] = onward
            here = np.flatnonzero((lengths > begin) & (lengths <= end))
            beta[lengths[here] - first, here] = 0
            rest = offset + after - total
            for start in range(end - first - 1, -1, -1):
                ends = range(max(start, begin - first) + 1, min(end - first, start + self.longest) + 1)
                through = {stop: beta[stop] + steps[start, stop] for stop in ends if (start, stop) in steps}
                beta[start] = _log_sum([beta[start], *through.values()], beta[start])
                for stop, way in through.items():
                    hit = np.flatnonzero(pieces[start, stop] >= 0)
                    share = np.exp(alpha[start, hit] + way[hit] + rest[hit]) * counts[hit]
                    np.add.at(used, pieces[start, stop][hit] * self.log_weights.shape[1] + language[hit], share)
            if begin:
                onward, after = _levelled(beta[: begin - first + 1], after)
        return used.reshape(self.log_weights.shape)


def _forward(steps: dict[tuple[int, int], np.ndarray], known: np.ndarray, n: int) -> np.ndarray:
    """Log probability of all ways through the first 0, 1, ... ``n`` bytes, from the first of these and the log weights of pieces by start and end."""
    alpha = np.concatenate((known, np.zeros((n + 1 - len(known), *known.shape[1:]), np.float32)))
    for end in range(len(known), n + 1):
        alpha[end] = _log_sum([alpha[start] + steps[start, end] for start in range(end) if (start, end) in steps], alpha[end])
    return alpha


def _levelled(logs: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``logs`` with their largest value moved to ``offset``, so that they stay exact in long words."""
    most = logs.max(0)
    most[~np.isfinite(most)] = 0
    return logs - most, offset + most


def _log_sum(terms: list[np.ndarray], like: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of what the terms are logarithms of; -inf without any."""
    most = np.full_like(like, -1e30)
    for term in terms:
        np.maximum(most, term, out=most)
    total = np.zeros_like(like)
    for term in terms:
        total += np.exp(term - most)
    with np.errstate(divide="ignore"):
        return most + np.log(total)


def _piece_hash(table: np.ndarray) -> np.ndarray:
    """Polynomial hash of each row's first 1, 2, ... bytes."""
    out = np.empty(table.shape, np.uint64)
    h = np.zeros(len(table), np.uint64)
    for k in range(table.shape[1]):
        h = h * np.uint64(_BASE) + (table[:, k].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        out[:, k] = h
    return out


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words with a space in front (the vocabulary's mark of a word's start) as matrices: word numbers, bytes and lengths.

    Words of more than one step share matrices of one, two, four... times as many steps.
    """
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        length = len(word) + 1
        groups.setdefault(length if length <= PART else PART << ((length - 1) // PART).bit_length(), []).append(i)
    for width, members in groups.items():
        most = PART_BYTES // width if width <= PART else max(1, min(PART_BYTES // PART, LONG_BYTES // width))
        for k in range(0, len(members), most):
            at = members[k : k + most]
            data = b"".join((b" " + words[i]).ljust(width, b"\0") for i in at)
            yield np.array(at), np.frombuffer(data, np.uint8).reshape(-1, width), np.array([len(words[i]) + 1 for i in at])


def _columns(prefix: str, languages: int) -> list[str]:
    return [f"{prefix}{k}" for k in range(languages)]


def _count_words(languages: int):
    """Distinct words with their occurrences in training texts of each language (0 if only others have them)."""

    def merged(parts: list[tuple]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        hashes, words, counts = zip(*parts)
        h, first, inverse = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        counts = np.concatenate(counts)
        totals = np.stack([np.bincount(inverse, column, len(h)).astype(np.int64) for column in counts.T], axis=1)
        return h, pa.concat_arrays(words).take(pa.array(first)), totals

    def record(part: tuple) -> pa.RecordBatch:
        h, words, counts = part
        return pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), words, *map(pa.array, counts.T)], ["hash", "word", *_columns("n", languages)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = [], 0
        for rows, texts in text_chunks(batches):
            words = scan_words(texts)
            if not len(words.hashes):
                continue
            language = np.repeat(rows.column("language").to_numpy(), np.diff(words.first))
            h, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            n = np.bincount(inverse * (languages + 1) + language, minlength=len(h) * (languages + 1)).reshape(len(h), -1)[:, :languages]
            held.append((h, _cut_out(words.buffer.lower(), words.starts[first], words.ends[first]), n))
            fresh += len(h)
            if fresh >= TASK_WORDS:
                held, fresh = [merged(held)], 0
                if len(held[0][0]) >= TASK_WORDS:
                    yield record(held.pop())
        if held:
            yield record(merged(held))

    return run


def _cut_out(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of ``buffer`` from each start to its end, in an array of their own."""
    order = np.argsort(starts)
    # Parts and the gaps between them take turns; the parts are then taken in the order asked for.
    edges = np.stack([starts[order], ends[order]], axis=1).ravel().astype(np.int64)
    turns = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(buffer)])
    place = np.empty(len(order), np.int64)
    place[order] = 2 * np.arange(len(order))
    return turns.take(pa.array(place)).cast(pa.binary())


def _counts(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy() for c in batch.schema.names if c.startswith("n")], axis=1)


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``BATCH_WORDS``: arrays of equally long words pay off when they are long."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= BATCH_WORDS:
            yield pa.concat_batches(held)
            held, n = [], 0
    if held:
        yield pa.concat_batches(held)


def _fit(words: DataFrame, lattice: Lattice) -> Lattice:
    """The lattice with weights refitted to the words' counts; one row per piece of the vocabulary comes back to the driver."""
    shared = words.sparkSession.sparkContext.broadcast(lattice)
    names = _columns("u", lattice.log_weights.shape[1])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(shared.value.log_weights.shape)
        for batch in _gathered(batches):
            counts = _counts(batch)
            for at, table, lengths in _by_length(batch.column("word").to_pylist()):
                used += shared.value.expected_counts(table, counts[at], lengths)
        piece = np.flatnonzero(used.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(piece), *map(pa.array, used[piece].T)], ["piece", *names])

    schema = ", ".join(["piece long", *(f"{u} double" for u in names)])
    trained = words.where(" + ".join(_columns("n", len(names))) + " > 0")
    found = trained.mapInArrow(run, schema).groupBy("piece").agg(*(F.sum(u).alias(u) for u in names)).toPandas()
    used = np.full(lattice.log_weights.shape, 0.01)  # pieces without use stay possible
    used[found["piece"]] += found[names].to_numpy()
    return lattice._replace(log_weights=np.log(used / used.sum(0)))


def _word_scores(words: DataFrame, lattice: Lattice, tokens: np.ndarray, once: np.ndarray) -> DataFrame:
    """Log10 probability of each word in each language.

    A word not met before has the share of words that were met once.
    """
    shared = words.sparkSession.sparkContext.broadcast(lattice)
    new = (once + 1) / (tokens + 2)
    names = _columns("s", len(tokens))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            counts = _counts(batch)
            spelled = np.zeros(counts.shape)
            for at, table, lengths in _by_length(batch.column("word").to_pylist()):
                spelled[at] = shared.value.forward(table, lengths)
            with np.errstate(divide="ignore"):
                whole = np.log((1 - new) * counts / np.maximum(tokens, 1))
            score = np.logaddexp(whole, np.log(new) + spelled) / math.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("hash"), pa.array(counts.sum(1)), *map(pa.array, score.T)], ["hash", "n", *names])

    return words.mapInArrow(run, ", ".join(["hash long, n long", *(f"{s} double" for s in names)]))


def _score_texts(common, columns: list[str]):
    """Sums over the common words of each text, and the rest of its words with their counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, *scores = common.value
        table = HashTable(hashes.view(np.uint64), np.arange(len(hashes)))
        sums = {"known": counts > 0, "logs": np.log10(counts + 1.0)} | {f"s{k}": s for k, s in enumerate(scores)}
        for rows, texts in text_chunks(batches):
            words = scan_words(texts)
            text = np.repeat(np.arange(len(texts)), np.diff(words.first))
            at = table.get(words.hashes)
            hit = at >= 0
            text_hit, at_hit = text[hit], at[hit]
            # What is left are rare words, passed on for a join.
            rest, of = words.hashes[~hit].view(np.int64), text[~hit]
            bounds = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(c) for c in columns),
                    pa.array(np.diff(words.first), pa.int64()),
                    *(pa.array(np.bincount(text_hit, w[at_hit], len(texts)).astype(float)) for w in sums.values()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(rest)),
                ],
                [*columns, "n_words", *sums, "rare"],
            )

    return run


def score_documents(docs: DataFrame, held_out: Column, language: Column | None = None, ranks_path: str | None = None) -> DataFrame:
    """Log10 probability of every whole text under a subword lattice fitted to the rows that aren't ``held_out``.

    ``docs`` has ``doc_id`` (long) and ``text``. ``language`` (text) groups the
    training rows; it isn't looked at for scoring, where a text may be in any
    language. Letters A-Z count as lower case. Tokens are the text's words and
    then one end. Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (words as units, one added to each count) and ``score`` (the
    lattice). A null or blank text is its end alone. With no training rows every
    token is unknown and the lattice keeps the vocabulary's own weights.
    ``held_out`` null counts as false.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(language if language is not None else F.lit(""), F.lit("")).alias("name"),
        F.col("text").cast("string").alias("text"),
    )
    sizes = docs.where(~F.col("held_out")).groupBy("name").count()
    training_docs = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    largest = sizes.orderBy(F.desc("count"), "name").limit(MOST_LANGUAGES).collect()
    shares = [row["count"] for row in largest]
    shares = np.array([*shares, training_docs - sum(shares)] if training_docs > sum(shares) or not shares else shares, float)
    k = len(shares)
    # Texts that are held out have the number k and aren't counted.
    number = F.when(F.col("held_out"), k)
    for i, row in enumerate(largest):
        number = number.when(F.col("name") == row["name"], i)
    docs = docs.withColumn("language", number.otherwise(k - 1)).drop("name")

    n, s = _columns("n", k), _columns("s", k)
    schema = ", ".join(["hash long, word binary", *(f"{c} long" for c in n)])
    words = freeze(docs.mapInArrow(_count_words(k), schema).groupBy("hash", "word").agg(*(F.sum(c).alias(c) for c in n)))
    met = F.count(F.when(F.expr(" + ".join(n)) > 0, 1))
    found = words.agg(met, *(F.coalesce(F.sum(c), F.lit(0)) for c in n), *(F.count(F.when(F.col(c) == 1, 1)) for c in n)).first()
    tokens, once = np.array(found[1 : k + 1], float), np.array(found[k + 1 :], float)
    train_tokens, distinct = int(sum(found[1 : k + 1])) + training_docs, found[0] + (training_docs > 0)

    lattice = Lattice.load(read_ranks(spark, ranks_path or vocabulary_path()), k)
    for _ in range(ROUNDS if tokens.sum() else 0):
        lattice = _fit(words, lattice)
    scored = freeze(_word_scores(words, lattice, tokens, once))

    # The least power of two such that not more than COMMON_WORDS words are as frequent.
    by_digits = dict(scored.groupBy(F.length(F.bin("n")).alias("digits")).count().collect())
    digits, total = max(by_digits, default=0) + 1, 0
    while digits > 0 and total + by_digits.get(digits - 1, 0) <= COMMON_WORDS:
        digits -= 1
        total += by_digits.get(digits, 0)
    is_common = F.length(F.bin("n")) >= digits
    table = scored.where(is_common).toPandas()
    common = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("hash", "n", *s)))

    columns = ["row", "doc_id", "held_out"]
    sums = ["known", "logs", *s]
    schema = ", ".join(["row long, doc_id long, held_out boolean, n_words long", *(f"{c} double" for c in sums), "rare array<long>"])
    texts = freeze(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_score_texts(common, columns), schema))
    rare = (
        texts.select(F.col("row").alias("of"), F.explode("rare").alias("hash"))
        .join(scored.where(~is_common), "hash")
        .groupBy("of")
        .agg(F.sum(F.when(F.col("n") > 0, 1.0)).alias("r_known"), F.sum(F.log10(F.col("n") + 1)).alias("r_logs"), *(F.sum(c).alias(f"r_{c}") for c in s))
    )
    full = texts.join(rare, F.col("row") == F.col("of"), "left")
    full = full.withColumns({c: F.col(c) + F.coalesce(F.col(f"r_{c}"), F.lit(0.0)) for c in sums})

    n_tokens = F.col("n_words") + 1
    end = (training_docs + 1) / (train_tokens + 2)
    by_language = [F.col(c) + math.log10((share + 1) / (shares.sum() + k)) for c, share in zip(s, shares)]
    most = F.greatest(*by_language) if k > 1 else by_language[0]
    marginal = most + F.log10(sum(F.pow(F.lit(10.0), c - most) for c in by_language))
    return full.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(training_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + math.log10(training_docs + 1) - n_tokens * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (marginal + F.col("n_words") * math.log10(1 - end) + math.log10(end)).alias("score"),
    )

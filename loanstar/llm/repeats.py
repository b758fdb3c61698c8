"""Removing long byte strings that already occurred earlier in a corpus.

The repeated strings are found with a suffix order of many texts, built column
by column: each round puts one more symbol in front of every text's suffix and
updates, from the transform (the symbols in the order of the suffixes behind
them), the order of all suffixes and the common prefixes of neighbours. To run
it on a corpus of any size, the texts are first cut where repeats can be told
apart by content alone:

1. Each ``min_bytes`` window belongs to the smallest hashed 24-gram in it, its
   anchor. Neighbouring windows with one anchor form a segment. Equal windows
   have equal anchors, so only segments with the same anchor can repeat each
   other, wherever they lie.
2. Segments are sorted by anchor in one shuffle. A segment that equals an
   earlier one is a repeat as a whole; equal segments within a task are settled
   before the shuffle. An anchor with one segment is done.
3. What is left are anchors with segments that differ, such as those at the
   edges of copied passages. The column-wise construction finds the windows
   that they share. An anchor with so many of them that no task should hold
   them all (the edge of a passage that much of the corpus has) is compared
   window by window: equal windows meet in a sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import freeze, partitions, text_chunks
from .words import mix

GRAM = 24
KEY = "__doc"  # the doc_id without nulls, beside the columns of the caller
NO_ID = (1 << 63) - 1  # stands for a missing doc_id and comes last
TASK_SEGMENTS = 1_000_000  # segments that a task holds to settle equal ones itself
BATCH_SEGMENTS = 20_000  # segments that are put in suffix order together, if not of one anchor
CROWDED_SEGMENTS = 5_000  # segments of crowded anchors whose windows a task sorts at once
POSITION_BITS = 24


def _hashed_grams(buffer: bytes) -> np.ndarray:
    """A 64-bit hash of the 24 bytes from each position on."""
    eight = np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))
    h = eight * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    out = h[:-16] * np.uint64(0xBF58476D1CE4E5B9)
    out += h[8:-8]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0x94D049BB133111EB)
    out += h[16:]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        a = np.minimum(a[:-step], a[step:])
        step *= 2
    return np.minimum(a[: len(a) - (width - step)], a[width - step :]) if width > step else a


def segments(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Text index, start, number of windows, anchor offset, anchor and content hash of each segment of ``texts``."""
    width = min_bytes - GRAM + 1
    lengths = np.array([len(t) for t in texts], np.int64)
    buffer = b"".join([*texts, bytes(min_bytes + GRAM)])
    begin = np.cumsum(lengths) - lengths
    stop = begin + np.maximum(lengths - min_bytes + 1, 0)  # end of each text's window starts
    grams = _hashed_grams(buffer)
    # The low bits hold the position, so that the first of equal grams is the anchor.
    bits = np.uint64(max(POSITION_BITS, len(buffer).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = _sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), width)
    starts = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, begin)
    text = np.searchsorted(begin, starts, "right") - 1
    inside = starts < stop[text]
    following = np.append(starts[1:], len(buffer))[inside]
    starts, text = starts[inside], text[inside]
    windows = np.minimum(following, stop[text]) - starts
    anchor = (least[starts] & low).astype(np.int64)
    last = starts + windows + (min_bytes - 1 - GRAM)
    content = mix(windows.astype(np.uint64))
    for offset in range(0, min_bytes + width, GRAM):
        content = mix(content + grams[np.minimum(starts + offset, last)])
    content |= np.uint64(1)
    return text, starts - begin[text], windows, anchor - starts, grams[anchor], content


# A segment's place: 17 bits of its text's checksum (to tell rows with the same
# doc_id apart), 32 of its start in the text, 7 of its number of windows and 7
# of where its anchor is. Places of one text are in the order of their starts.
def _place(checksum, start, windows, anchor):
    return (checksum << 46) | (start << 14) | (windows << 7) | anchor


def _start(place):
    return (place >> 14) & 0xFFFFFFFF


def _windows(place):
    return (place >> 7) & 127


def _checksum(text: bytes) -> int:
    return zlib.crc32(text) & 0x1FFFF


_SEGMENT = "anchor long, content long, doc long, place long"


def _scan(min_bytes: int):
    def settle(parts: list[np.ndarray]) -> pa.RecordBatch:
        anchor, content, doc, place = np.concatenate(parts, axis=1)
        order = np.lexsort((place, doc, content, anchor))
        anchor, content, doc, place = (x[order] for x in (anchor, content, doc, place))
        again = np.zeros(len(doc), bool)
        again[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]) & ((doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))
        content[again] = 0  # a known repeat: it travels under a key of its own
        anchor[again] = mix((doc[again] ^ place[again]).view(np.uint64)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, content, doc, place)], ["anchor", "content", "doc", "place"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for rows, texts in text_chunks(batches):
            if not any(len(t) >= min_bytes for t in texts):
                continue
            text, start, windows, offset, anchor, content = segments(texts, min_bytes)
            doc = rows.column("doc").to_numpy(zero_copy_only=False)
            check = np.array([_checksum(t) for t in texts], np.int64)
            held.append(np.stack([anchor.view(np.int64), content.view(np.int64), doc[text], _place(check[text], start, windows, offset)]))
            n += len(text)
            if n >= TASK_SEGMENTS:
                yield settle(held)
                held, n = [], 0
        if held:
            yield settle(held)

    return run


def _sort_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of segments sorted by anchor, content, doc and place: repeats (anchor null) and those to compare by windows.

    It looks at one row and the one before, so an anchor may have any number of segments.
    """

    def result(anchor, doc, place, repeat) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(anchor, mask=repeat), pa.array(doc), pa.array(place)], ["anchor", "doc", "place"])

    before = None  # last row of the batch before
    waiting = None  # first segment of the latest anchor, while all its segments are equal
    for batch in batches:
        anchor, content, doc, place = (batch.column(k).to_numpy() for k in range(4))
        if not len(anchor):
            continue
        if before is None:
            before = (~anchor[0], 0, 0, 0)
        prior = [np.append(np.array([b], np.int64), x[:-1]) for b, x in zip(before, (anchor, content, doc, place))]
        new_anchor = anchor != prior[0]
        new_content = new_anchor | (content != prior[1])
        twin = ~new_content & (doc == prior[2]) & (place == prior[3])  # the same row again
        known = content == 0
        repeat = known | (~new_content & ~twin)
        first = new_content & ~known
        # An anchor is compared by windows if a second content follows its first.
        opens = first & new_anchor
        group = np.cumsum(opens)
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[group[first & ~new_anchor]] = True
        compare = first & mixed[group]
        extra = []
        if waiting is not None and mixed[0]:
            extra, waiting = [waiting], None
        if group[-1]:
            at = np.flatnonzero(opens)[-1]
            waiting = None if mixed[-1] else (anchor[at], doc[at], place[at])
        chosen = repeat | compare
        if chosen.any():
            yield result(anchor[chosen], doc[chosen], place[chosen], repeat[chosen])
        if extra:
            yield result(*(np.array([v], np.int64) for v in extra[0]), np.array([False]))
        before = (anchor[-1], content[-1], doc[-1], place[-1])


_PIECE = "anchor long, doc long, place long, bytes binary, known boolean"


def _window_rows(texts: list[bytes], doc: np.ndarray, place: np.ndarray, min_bytes: int) -> pa.RecordBatch:
    """A row for each window of the segments ``texts``, with its content's hash as anchor.

    Windows that start earlier among these segments are known repeats; they
    travel under a key of their own, so that a frequent window doesn't gather.
    """
    n = _windows(place)
    lengths = np.array([len(t) for t in texts], np.int64)
    of = np.repeat(np.arange(len(n)), n)
    window = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(lengths) - lengths)[of] + window
    grams = _hashed_grams(b"".join([*texts, bytes(GRAM)]))
    key = mix(grams[at])
    for offset in (*range(GRAM, min_bytes - GRAM, GRAM), min_bytes - GRAM):
        key = mix(key + grams[at + offset])
    doc, place = doc[of], _place(place[of] >> 46, _start(place)[of] + window, 1, 0)
    order = np.lexsort((place, doc, key))
    key, doc, place = key[order].view(np.int64), doc[order], place[order]
    known = np.zeros(len(key), bool)
    known[1:] = (key[1:] == key[:-1]) & ((doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))
    key[known] = mix((doc[known] ^ place[known]).view(np.uint64)).view(np.int64)
    columns = [pa.array(key), pa.array(doc), pa.array(place), pa.nulls(len(key), pa.binary()), pa.array(known)]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "place", "bytes", "known"])


def _cut(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments that a text was asked for, or the windows of those whose anchor is crowded."""
    crowded: list[tuple] = []

    def windows() -> pa.RecordBatch:
        doc, place, texts = zip(*crowded)
        crowded.clear()
        return _window_rows(list(texts), np.array(doc, np.int64), np.array(place, np.int64), min_bytes)

    for batch in batches:
        out: list[tuple] = []
        for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in (KEY, "text", "__wanted"))):
            text = (text or "").encode()
            check = _checksum(text)
            for w in wanted:
                place = w["place"]
                if place >> 46 == check:
                    start = _start(place)
                    data = text[start : start + _windows(place) + min_bytes - 1]
                    if w["crowded"]:
                        crowded.append((doc, place, data))
                    else:
                        out.append((w["anchor"], doc, place, data, False))
            if len(crowded) >= CROWDED_SEGMENTS:
                yield windows()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["anchor", "doc", "place", "bytes", "known"])
    if crowded:
        yield windows()


def suffix_orders(table: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column from the last to the first, the rows in the order of what they hold from there on.

    Yields the column, the order, and each row's common prefix with the row
    before it, once ``depth`` columns are in. A round costs time in proportion
    to the rows: it sorts by one symbol, keeping the order of the round before.
    """
    order = np.arange(len(table))
    common = np.zeros(len(table) + 1, np.int16)  # one more, for ranges that end at the last row
    for column in range(table.shape[1] - 1, -1, -1):
        transform = table[order, column]
        moved = np.argsort(transform, kind="stable")
        order, symbols = order[moved], transform[moved]
        # Neighbours with one symbol share it and what all rows between them shared before.
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        updated = np.zeros_like(common)
        if len(same):
            ranges = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
            updated[same] = np.minimum.reduceat(common if column < table.shape[1] - 1 else updated, ranges)[::2] + 1
        common = updated
        if table.shape[1] - column >= depth:
            yield column, order, common[:-1]


def repeated_windows(texts: list[bytes], doc: np.ndarray, place: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and window number of each window of the segments ``texts`` that also starts earlier."""
    width = min_bytes - GRAM + 1
    # Segments are aligned at their anchors, as equal windows have them in one place.
    table = np.zeros((len(texts), width - 1 + min_bytes), np.uint16)
    left = width - 1 - (place & 127)
    for row, text, a in zip(table, texts, left.tolist()):
        row[a : a + len(text)] = np.frombuffer(text, np.uint8)
        row[a : a + len(text)] += 1
    found = []
    for column, order, common in suffix_orders(table, min_bytes):
        shared = common >= min_bytes
        several = shared | np.append(shared[1:], False)
        text = order[several]
        window = column - left[text]
        group = np.cumsum(~shared)[several]
        real = (window >= 0) & (window < _windows(place)[text])
        found.append(np.stack([np.full(real.sum(), column), group[real], text[real], window[real]]))
    column, group, text, window = np.concatenate(found, axis=1)
    key = _start(place)[text] + window + (place[text] >> 46 << 32)
    order = np.lexsort((key, doc[text], group, column))
    column, group, text, window, key = (x[order] for x in (column, group, text, window, key))
    opens = np.ones(len(text), bool)
    opens[1:] = (column[1:] != column[:-1]) | (group[1:] != group[:-1])
    leader = np.maximum.accumulate(np.where(opens, np.arange(len(text)), 0))
    later = (doc[text] != doc[text[leader]]) | (key != key[leader])
    return text[later], window[later]


def _compare(min_bytes: int):
    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        texts = table.column("bytes").to_pylist()
        doc, place = (table.column(c).to_numpy() for c in ("doc", "place"))
        text, window = repeated_windows(texts, doc, place, min_bytes)
        order = np.lexsort((window, text))
        text, window = text[order], window[order]
        # Neighbouring windows of a segment make one piece.
        opens = np.ones(len(text), bool)
        opens[1:] = (text[1:] != text[:-1]) | (window[1:] != window[:-1] + 1)
        at = np.flatnonzero(opens)
        n = np.diff(np.append(at, len(text)))
        text, window = text[at], window[at]
        pieces = _place(place[text] >> 46, _start(place[text]) + window, n, 0)
        return pa.RecordBatch.from_arrays([pa.array(doc[text]), pa.array(pieces)], ["doc", "place"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        before = None  # last single window
        for batch in batches:
            single = batch.column("bytes").is_null()
            windows, batch = batch.filter(single), batch.filter(pc.invert(single))
            if windows.num_rows:
                anchor, doc, place, known = (windows.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "doc", "place", "known"))
                before = before or (~anchor[0], 0, 0)
                same = [x == np.append(np.array([b], np.int64), x[:-1]) for b, x in zip(before, (anchor, doc, place))]
                repeat = known | (same[0] & ~(same[1] & same[2]))
                before = (anchor[-1], doc[-1], place[-1])
                yield pa.RecordBatch.from_arrays([pa.array(doc[repeat]), pa.array(place[repeat])], ["doc", "place"])
            anchor = batch.column("anchor").to_numpy()
            edges = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), len(anchor)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if size >= BATCH_SEGMENTS and held[-1].column("anchor")[-1].as_py() != anchor[a]:
                    yield settle(held)
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += b - a
        if held:
            yield settle(held)

    return run


def _strip(min_bytes: int, columns: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("__places").to_pylist()):
                text = (text or "").encode()
                check = _checksum(text) if places else 0
                spans = sorted((_start(p), _start(p) + _windows(p) + min_bytes - 1) for p in places or () if p >> 46 == check)
                parts, at, n = [], 0, 0
                merged: list[list[int]] = []
                for a, b in spans:
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                for a, b in merged:
                    parts.append(text[at:a])
                    at, n = b, n + b - a
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(n)
                runs.append(len(merged))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                [*columns, "kept_bytes", "n_removed", "n_spans"],
            )

    return run


def remove_repeats(docs: DataFrame, min_bytes: int = 100, group_segments: int = BATCH_SEGMENTS) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` string that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller doc_id, or further to the
    front of the same one. Texts are UTF-8 bytes, strings never cross documents
    and are judged on the input, not on what is left.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns its columns and rows
    with ``kept_bytes`` (the remaining bytes), ``n_removed`` and ``n_spans``
    (removed runs); columns of ``docs`` with these names are replaced. A null
    text is empty. A missing doc_id comes last. Rows with one doc_id and one
    text count as one document: none is earlier than the other.
    ``min_bytes`` is 48 to 150. An anchor with more than ``group_segments``
    different segments is crowded; the result doesn't depend on it.
    """
    if not 2 * GRAM <= min_bytes <= 150:
        raise ValueError("min_bytes must be from 48 to 150")
    columns = [c for c in docs.columns if c not in ("kept_bytes", "n_removed", "n_spans")]
    n = partitions(docs.sparkSession)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    scanned = docs.select(key.alias("doc"), F.col("text")).mapInArrow(_scan(min_bytes), _SEGMENT)
    order = ["anchor", "content", "doc", "place"]
    found = freeze(scanned.repartition(n, "anchor").sortWithinPartitions(*order).mapInArrow(_sort_out, "anchor long, doc long, place long"))

    # Both uses of the texts read the same columns, so that they share one shuffle.
    texts = docs.select(key.alias(KEY), *columns).repartition(n, KEY)
    unsettled = found.where("anchor is not null")
    crowded = unsettled.groupBy("anchor").count().where(F.col("count") > group_segments).select("anchor", F.lit(True).alias("of_many"))
    unsettled = unsettled.join(crowded, "anchor", "left").withColumn("crowded", F.col("of_many").isNotNull())
    wanted = unsettled.groupBy(F.col("doc").alias(KEY)).agg(F.collect_list(F.struct("anchor", "place", "crowded")).alias("__wanted"))
    compared = (
        texts.join(wanted, KEY)
        .mapInArrow(lambda batches: _cut(batches, min_bytes), _PIECE)
        .repartition(n, "anchor")
        .sortWithinPartitions("anchor", "doc", "place")
        .mapInArrow(_compare(min_bytes), "doc long, place long")
    )
    repeats = found.where("anchor is null").select("doc", "place").union(compared)
    places = repeats.groupBy(F.col("doc").alias(KEY)).agg(F.collect_list("place").alias("__places"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return texts.join(places, KEY, "left").mapInArrow(_strip(min_bytes, columns), f"{kinds}, kept_bytes binary, n_removed long, n_spans long")

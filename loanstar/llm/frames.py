"""Small helpers shared by the corpus operators: shared storage, row batches and grouped streaming."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from loanstar.session import work_dir

# A task scans texts in chunks of about this many bytes, so that the arrays it
# derives from them stay small whatever the size of a batch.
CHUNK_BYTES = 500_000


def freeze(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder, with its lineage cut."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8 bytes (null: empty), each slice about ``CHUNK_BYTES`` long.

    A text is never cut: a longer one is a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start), [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
            start = stop


def row_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, dict[str, list]]]:
    """Runs of rows with equal ``keys``, as columns of Python values, from batches sorted by these keys.

    Only one run is held at a time.
    """
    current, rows = None, None
    for batch in batches:
        columns = batch.to_pydict()
        marks = list(zip(*(columns[k] for k in keys)))
        start = 0
        for i in range(1, len(marks) + 1):
            if i < len(marks) and marks[i] == marks[start]:
                continue
            if rows is not None and marks[start] == current:
                for name, values in columns.items():
                    rows[name].extend(values[start:i])
            else:
                if rows is not None:
                    yield current, rows
                current, rows = marks[start], {name: values[start:i] for name, values in columns.items()}
            start = i
    if rows is not None:
        yield current, rows

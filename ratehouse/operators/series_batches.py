"""Recursive and iterative per-currency computations that window functions can't express.

Spark partitions the rows by currency and sorts them. Each task then processes its partition in Arrow batches aligned
to currency boundaries, so NumPy handles hundreds of complete series per call and memory use stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_ROWS = 250_000


class SeriesBatch:
    """A batch of complete time series, each stored contiguously and sorted by date."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.keys = {"rate_date": rows["rate_date"], "char_code": rows["char_code"]}
        self.days = rows["rate_date"].cast(pa.int32()).to_numpy()
        self.starts = _find_series_offsets(rows)
        self.lengths = np.diff(self.starts, append=len(rows))
        self.codes = rows["char_code"].take(self.starts)
        # Each row's series index and its zero-based position within that series.
        self.series = np.repeat(np.arange(len(self.starts)), self.lengths)
        self.steps = np.arange(len(rows)) - self.starts[self.series]

    @property
    def returns(self) -> np.ndarray:
        """The `log_return` column, with nulls converted to NaN."""
        return self.rows["log_return"].to_numpy(zero_copy_only=False)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum a per-row array within each series."""
        return np.add.reduceat(values.astype(np.float64), self.starts)


def map_series(
    df: DataFrame,
    func: Callable[[SeriesBatch], Mapping],
    schema: str,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Apply `func` to batches of rows keyed by `char_code` and `rate_date`. It must return the columns of `schema`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_series(batches, batch_rows):
            yield pa.RecordBatch.from_pydict(func(SeriesBatch(rows)))

    return (
        df.repartition("char_code")
        .sortWithinPartitions("char_code", "rate_date")
        .mapInArrow(process_partition, schema)
    )


def _find_series_offsets(rows: pa.RecordBatch) -> np.ndarray:
    codes = rows["char_code"]
    code_changed = pc.not_equal(codes[1:], codes[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], code_changed]))


def _rebatch_by_series(
    batches: Iterator[pa.RecordBatch], batch_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, new_row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        new_row_count += len(batch)
        if new_row_count >= batch_rows:
            rows = pa.concat_batches(buffer)
            last_series_offset = int(_find_series_offsets(rows)[-1])
            if last_series_offset:
                yield rows[:last_series_offset]
            buffer, new_row_count = [rows[last_series_offset:]], 0
    if any(len(batch) for batch in buffer):
        yield pa.concat_batches(buffer)

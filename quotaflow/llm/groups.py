"""Groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one group each, from rows that come sorted by ``grp``."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if not batch.num_rows:
            continue
        group = batch["grp"].to_numpy()
        edges = np.flatnonzero(group[1:] != group[:-1]) + 1
        bounds = [0, *edges.tolist()]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)
        rest = batch.slice(bounds[-1])
    if rest is not None:
        yield rest

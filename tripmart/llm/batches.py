"""Cutting Arrow data into portions of bounded size inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(texts: pa.Array, size: int = 1_000_000) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``size`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(lengths), 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield texts.slice(start, end - start)
        start = end

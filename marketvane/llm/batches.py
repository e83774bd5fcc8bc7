"""Helpers for running NumPy code over text columns in size-bounded batches."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketvane.llm.columns import sanitize_text
from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 1 << 20

TextKernel = Callable[[list[str]], Sequence]
PartitionFunction = Callable[[Iterator], Iterator]


def release_memory() -> None:
    """Release freed memory to the operating system.

    Spark keeps idle Python workers alive, and each would otherwise stay at its peak memory usage.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(func: PartitionFunction) -> PartitionFunction:
    """Wrap a partition function to release memory after it has processed all of its batches."""

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        release_memory()

    return wrapper


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, ending each once it reaches ``slice_bytes``."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + slice_bytes)), len(texts)
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    text_col: Column | str,
    make_kernel: Callable[[], TextKernel],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a ``return_type`` value. ``make_kernel`` is called once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for text_slice in iter_text_slices(batch, slice_bytes):
                yield pa.array(kernel(batch[text_slice].to_pylist()), arrow_type)

    return F.arrow_udf(with_memory_release(apply_kernel), return_type)(
        sanitize_text(text_col)
    )

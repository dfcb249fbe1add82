"""Helpers for the Arrow batches that tasks work on."""

import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PREFETCH_AFTER_SECONDS = 10.0
MAX_PREFETCH_BATCHES = 3

Batch = pa.Array | pa.RecordBatch


def slice_batches(
    batches: Iterable[Batch], sizes_of: Callable[[Batch], pa.Array], budget: int
) -> Iterator[Batch]:
    """The rows of all batches in order, in runs whose sizes add up to about ``budget``; a row is never cut."""
    for batch in prefetch_batches(batches):
        sizes = sizes_of(batch).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // budget, prepend=-1)
        ).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def slice_text_batches(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """The texts of all batches in order, about ``max_bytes`` at a time, with null as the empty text."""
    for texts in slice_batches(batches, pc.binary_length, max_bytes):
        yield texts.fill_null("")
    # The worker outlives its task, and would otherwise keep the freed pages through later stages.
    pa.default_memory_pool().release_unused()


def prefetch_batches(
    batches: Iterable[Batch], patience: float = PREFETCH_AFTER_SECONDS
) -> Iterator[Batch]:
    """The same batches, of which a few are read ahead while the work on one takes long.

    A worker reads and writes on one TCP socket. If the kernel drops a packet of the input that waits
    there, it may ignore the acknowledgements for the output too, until some input is read. A worker
    in the middle of a large write would then wait for ever.
    """
    source, ahead = iter(batches), deque()

    def read_ahead(finished: threading.Event) -> None:
        while len(ahead) < MAX_PREFETCH_BATCHES and not finished.wait(patience):
            ahead.extend(islice(source, 1))

    with ThreadPoolExecutor(max_workers=1) as reader:
        while (batch := ahead.popleft() if ahead else next(source, None)) is not None:
            finished = threading.Event()
            reading = reader.submit(read_ahead, finished)
            try:
                yield batch
            finally:
                finished.set()
            reading.result()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """The bytes of values, cut at offsets that count values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(binaries: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """How many values of a type each binary holds, and all these values; null holds none."""
    filled = binaries.cast(pa.binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, np.int32, len(filled) + 1, 4 * filled.offset)
    values = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(dtype)
    return np.diff(ends).astype(np.int64) // values.itemsize, values


def concatenate_lists(choices: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """For each list of positions in ``parts``, the parts at these positions joined into one list."""
    chosen = parts.take(choices.values)
    return pa.ListArray.from_arrays(chosen.offsets.take(choices.offsets), chosen.values)

"""Moving between Arrow columns and the flat NumPy arrays on which tasks work."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fraudlens.session import register_module_by_value

register_module_by_value(__name__)

# Working arrays take some tens of bytes per byte of text, so batches are worked through in chunks of this size.
CHUNK_BYTES = 2 << 20


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`. Nothing is copied."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten_values(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists end to end, and the offsets between them. A null list is empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_values(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Runs of whole texts of about ``chunk_bytes`` each."""
    starts = flat_bytes(texts)[1][:-1]
    cuts = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the given ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece. It depends on that piece alone, also for floats, and is 0 if the piece is empty."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit numbers one to one, with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_offsets(starts: np.ndarray) -> np.ndarray:
    """The offsets between the runs that are marked by their starts."""
    return np.append(np.flatnonzero(starts), len(starts))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit hashes. Sorting them with positions in their low bits does most of it quicker."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    nearly = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    return nearly[np.argsort(hashes[nearly], kind="stable")]

"""Vectorized text rewriting that dictionary-encodes fragments, so Python processes each distinct one only once."""

import itertools
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 2**23

_IS_LETTER, _IS_SIGN = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_letters, string.punctuation)
)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks of about ``PORTION_BYTES``, to bound memory usage."""
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // PORTION_BYTES
    chunk_starts = np.unique(chunk_ids, return_index=True)[1].tolist()
    return itertools.starmap(slice, itertools.pairwise([*chunk_starts, len(texts)]))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def letter_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over adjacent byte pairs that is true where punctuation follows a letter.

    Splitting there lets ``end`` and ``end.`` share a fragment.
    """
    return _IS_LETTER[data[:-1]] & _IS_SIGN[data[1:]]


def map_fragments(
    data: np.ndarray,
    text_offsets: np.ndarray,
    split_mask: np.ndarray,
    transform: Callable[[list[bytes]], list[bytes]],
) -> pa.Array:
    """Split each text into fragments, apply ``transform`` to the distinct ones and reassemble the texts.

    ``split_mask`` has one entry per adjacent byte pair and is true where the text should be split.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[text_offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    fragments = _split_at_offsets(data, fragment_offsets).dictionary_encode()
    replacements = pa.array(
        transform(fragments.dictionary.to_numpy(zero_copy_only=False).tolist()),
        pa.large_binary(),
    )
    output_data, output_offsets = get_bytes_and_offsets(
        replacements.take(fragments.indices)
    )
    return _split_at_offsets(
        output_data, output_offsets[fragment_offsets.searchsorted(text_offsets)]
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )

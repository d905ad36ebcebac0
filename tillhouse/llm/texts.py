"""Arrow and NumPy views of a batch of texts, for the work that operators do inside tasks.

A null text is an empty text in all of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
STEM_BYTES = 5

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNICODE_PLANE_SIZE = 1 << 16
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedTerms(NamedTuple):
    """The terms of several texts, end to end: a hash of each, a hash of its first bytes, and how many each text has."""

    hashes: np.ndarray
    stems: np.ndarray
    counts: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces with about ``limit`` bytes in their ``text`` column. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in chunk_ranges_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges over ``sizes``, each of which sums to at most ``limit`` plus its last item."""
    starts = find_run_starts(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For groups of ``counts`` items laid end to end, each item's group."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """For groups of ``counts`` items laid end to end, each item's place in its group."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def sum_by_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each group of ``counts`` consecutive values; zero for an empty group."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    sums[counts > 0] = np.add.reduceat(values, (np.cumsum(counts) - counts)[counts > 0])
    return sums


def lookup_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value among sorted ``keys``, or ``len(keys)`` if it is not there."""
    found = np.searchsorted(keys, wanted)
    if len(keys):
        found[keys.take(found, mode="clip") != wanted] = len(keys)
    return found


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between which each lies."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space, with A-Z lower-cased, end to end, and how many each text has."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = pieces.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), sum_by_group(
        is_word.astype(np.int64), pieces.value_lengths().to_numpy()
    )


def split_terms(texts: pa.Array) -> HashedTerms:
    """Hash the runs of letters and digits of any script, ignoring case and punctuation."""
    # A space before each text keeps its first term apart from the text before it.
    data, offsets = get_utf8_buffers(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    # Bytes are unsigned, so those below a range wrap around to beyond it.
    is_term = (data >= 128) | (data - ord("a") < 26) | (data - ord("0") < 10)
    is_term[_find_non_ascii_punctuation(data)] = False
    edges = np.flatnonzero(is_term[1:] != is_term[:-1]) + 1
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    heads = eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = splitmix64(heads)
    long = np.flatnonzero(sizes > 8)
    further = (sizes[long] - 1) // 8
    term = np.repeat(long, further)
    skip = 8 * (places(further) + 1)
    rest = (
        eight_bytes_at[starts[term] + skip]
        & _LOW_BYTE_MASKS[np.minimum(sizes[term] - skip, 8)]
    )
    hashes[long] += sum_by_group(
        splitmix64(splitmix64(rest) + skip.view(np.uint64)), further
    )

    counts = np.diff(np.searchsorted(starts, offsets))
    return HashedTerms(
        hashes, splitmix64(~(heads & _LOW_BYTE_MASKS[STEM_BYTES])), counts
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """One list for each group of ``counts`` consecutive values."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def _find_non_ascii_punctuation(data: np.ndarray) -> np.ndarray:
    """Where the bytes of punctuation beyond ASCII lie, in UTF-8 that is followed by spare bytes."""
    starts = np.flatnonzero(data >= 0xC0)
    lead, second, third, fourth = (
        data[skip:].take(starts).astype(np.int32) for skip in range(4)
    )
    sizes = np.int32(2) + (lead >= 0xE0) + (lead >= 0xF0)
    codes = (
        (lead & 0x7F >> sizes) << 18
        | (second & 63) << 12
        | (third & 63) << 6
        | fourth & 63
    ) >> 6 * (4 - sizes)
    found = np.flatnonzero(
        _build_punctuation_table(int(codes.max(initial=0)).bit_length()).take(codes)
    )
    return np.repeat(starts[found], sizes[found]) + places(sizes[found])


@cache
def _build_punctuation_table(bits: int) -> np.ndarray:
    """For each code point of at most so many bits, whether it is punctuation beyond ASCII."""
    text = (
        np.arange(min(1 << bits, sys.maxunicode + 1), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    characters = pa.chunked_array(
        list(text[start : start + _UNICODE_PLANE_SIZE])
        for start in range(0, len(text), _UNICODE_PLANE_SIZE)
    )
    return np.pad(
        pc.match_substring_regex(characters, _NON_ASCII_PUNCTUATION_PATTERN).to_numpy(),
        (0, (1 << bits) - len(text)),
    )

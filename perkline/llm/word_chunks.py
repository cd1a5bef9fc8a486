"""Cut texts before words and find the distinct chunks, so that tokenizers see each one once.

A chunk begins with a text or with a space that follows anything but white space. Byte-level
BPE splits texts there in any case, and no piece of a SentencePiece vocabulary holds such a
place, so the tokens of a text are those of its chunks in a row.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa

#: White space of two and three bytes in UTF-8, as numbers.
WIDE_SPACES = [0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin in the bytes of texts that lie between ``offsets``."""
    spaces = np.flatnonzero(data[3:] == 32) + 3
    last = data[spaces - 1].astype(np.int32)
    two = data[spaces - 2].astype(np.int32) << 8 | last
    three = data[spaces - 3].astype(np.int32) << 16 | two
    white = (last == 32) | (last >= 9) & (last <= 13)
    wide = np.flatnonzero(last >= 128)
    white[wide] = np.isin(two[wide], WIDE_SPACES) | np.isin(three[wide], WIDE_SPACES)
    starts = np.concatenate([offsets[:-1], spaces[~white]])
    return np.unique(starts[starts < len(data)])


def distinct_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct chunks, the number of each chunk in turn, and the bounds between texts among them."""
    starts = chunk_starts(data, offsets)
    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    chunks = pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(np.ascontiguousarray(data)))
    found = chunks.dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), np.searchsorted(starts, offsets)


def gather(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists number ``picks`` of those that ``bounds`` cut ``values`` into, in a row, and their bounds."""
    sizes = np.diff(bounds)[picks]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(ends[-1]) + np.repeat(bounds[:-1][picks] - ends[:-1], sizes)
    return values[places], ends


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values in a row, and the bounds between lists."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum()), np.concatenate([[0], np.cumsum(sizes)])

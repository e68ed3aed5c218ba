"""Words of a whole batch of texts at once, as arrays: numbers, places and exact window names.

A word is an unbroken stretch of bytes that are not separators.  Separators are ASCII,
so cutting UTF-8 bytes gives the same words as cutting the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII bytes other than digits and letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def sorted_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` (longs, none negative) in ascending order, equal ones as they come, and the sorted values."""
    bits = len(values).bit_length()
    if len(values) and int(values.max()) >> (63 - bits):
        order = np.argsort(values, kind="stable")
        return order, values[order]
    # Sorting value and place as one number is much faster than an argsort.
    packed = np.sort((values << bits) | np.arange(len(values)))
    return packed & ((1 << bits) - 1), packed >> bits


def number(values: np.ndarray) -> tuple[np.ndarray, int]:
    """``values`` (longs, none negative) renumbered from 0, and how many different ones there are."""
    order, values = sorted_places(values)
    new = np.ones(len(values), dtype=np.int64)
    new[1:] = values[1:] != values[:-1]
    names = np.empty(len(values), dtype=np.int64)
    names[order] = np.cumsum(new) - 1
    return names, int(new.sum())


class WordBatch:
    """The words of ``texts``; a NULL text has none.

    ``codes`` numbers each word by its bytes, ``dictionary`` has the bytes of each
    number, and ``first[i]`` to ``first[i + 1]`` are the words of text ``i``.
    ``bytes`` are those of all words, cut at ``offsets``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = BLANK, lower: bool = False):
        texts = texts.cast(pa.string()).fill_null("").cast(pa.binary())
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]]
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.data, self.ends = data, ends - ends[0]
        inside = ~separators[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        begins = self.ends[:-1][self.ends[:-1] < len(data)]
        starts[begins] = inside[begins]
        places = np.flatnonzero(starts)
        self.first = np.searchsorted(places, self.ends)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.first))
        offsets = np.append(np.cumsum(inside.astype(np.int64))[places] - 1, np.count_nonzero(inside)).astype(np.int64)
        self.offsets, self.bytes = offsets, data[inside]
        words = pa.Array.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(self.bytes)])
        coded = words.dictionary_encode()
        self.codes, self.dictionary = coded.indices.to_numpy().astype(np.int64), coded.dictionary

    def byte_counts(self, counted: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are marked in the table ``counted``."""
        return _between(counted[self.data], self.ends)

    def marks_in_words(self, counted: np.ndarray) -> np.ndarray:
        """For each word, how many of its bytes are marked in the table ``counted``."""
        return _between(counted[self.bytes], self.offsets)

    def word_counts(self, marked: np.ndarray) -> np.ndarray:
        """For each text, the sum of ``marked`` over its words."""
        return _between(marked, self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First places of all windows of ``width`` words (a power of two) inside one text, and their names.

        Windows of one text have the same name exactly if they have the same words.
        Names come from doubling: a window's name stands for those of its halves.
        """
        names, half = self.codes, 1
        while half < width and len(names) > half:
            names, _ = number(names[:-half] * (names.max() + 1) + names[half:])
            half *= 2
        if half < width:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        places = np.flatnonzero(self.text_of[: len(names)] == self.text_of[width - 1 :])
        names, _ = number(names[places] * len(self.first) + self.text_of[places])
        return places, names


def _between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values.astype(np.int64))])[ends])

"""Words of texts as bytes, numbered in flat arrays for vectorised work."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

# In Spark SQL: what separates words, and the letters that are lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Bytes that are part of words (A-Z as lower case); all others separate words.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: ASCII letters in lower case, digits, and all that is not ASCII."""
    return text.translate(_WORD_BYTES).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Stretches of a UTF-8 text between ASCII white space."""
    return text.split() if text else []


def numbered(word_lists: Iterable[list[bytes]], number: Callable[[bytes], int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words of several texts in one array, and the length of each text.

    A gap of one place, holding -1, follows each text, so that no stretch of known words
    reaches from one text into the next.
    """
    lists = list(word_lists)
    lengths = np.array([len(words) for words in lists], np.int64)
    places = int(lengths.sum())
    known = np.fromiter(map(number, chain.from_iterable(lists)), np.int32, places)
    ids = np.full(places + len(lists), -1, np.int32)
    ids[np.arange(places) + np.repeat(np.arange(len(lists)), lengths)] = known
    return ids, lengths


def text_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each text starts in the array of :func:`numbered`."""
    return np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]) if len(lengths) else np.zeros(0, np.int64)

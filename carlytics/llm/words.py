"""Splitting texts into words, as bytes, for use inside Spark tasks.

Working on UTF-8 bytes is exact here: only ASCII letters change case and only
ASCII characters separate words, and no byte of a longer character is ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LOWER_CASE = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
LETTERS_AND_DIGITS = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in LOWER_CASE
)


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; a null is empty.

    One text at a time, so that a long batch is not held twice.
    """
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased words between white space."""
    return text.translate(LOWER_CASE).split()


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters and digits; punctuation separates."""
    return text.translate(LETTERS_AND_DIGITS).split()

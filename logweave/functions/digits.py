"""Unicode decimal digits that may spell a log time.

A log time may be written with any decimal digit (general category Nd) of the Basic
Multilingual Plane, for example Arabic-Indic or full-width digits, each read by its value. The
table is derived from the Unicode database by that rule rather than written out: every BMP code
point of category Nd other than ASCII 0-9, in code point order, paired with the ASCII digit of
the same value.
"""

from __future__ import annotations

import unicodedata


def _bmp_non_ascii_digits() -> str:
    return "".join(
        chr(cp)
        for cp in range(0x80, 0x10000)
        if unicodedata.category(chr(cp)) == "Nd"
    )


NON_ASCII_DIGITS: str = _bmp_non_ascii_digits()
ASCII_EQUIVALENTS: str = "".join(str(unicodedata.digit(ch)) for ch in NON_ASCII_DIGITS)
ALL_DIGITS: str = "0123456789" + NON_ASCII_DIGITS


def code_point_ranges(chars: str) -> list[tuple[int, int]]:
    """The code points of ``chars`` as sorted, inclusive, maximal contiguous ranges."""
    points = sorted({ord(c) for c in chars})
    ranges: list[tuple[int, int]] = []
    for cp in points:
        if ranges and cp == ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], cp)
        else:
            ranges.append((cp, cp))
    return ranges

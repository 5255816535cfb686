"""Words made of ASCII letters and digits and of every character beyond ASCII."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_LOWER_OR_SPACE = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case; none for a null text."""
    return (text or b"").translate(_LOWER_OR_SPACE).split()


def words(text: Column) -> Column:
    """The same words as an array column; an empty array for a null text."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    apart = F.split(F.translate(F.coalesce(text, F.lit("")), upper, lower), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
    return F.array_remove(apart, "")

"""Cutting UTF-8 text into words."""

from __future__ import annotations

#: Byte table: letters A-Z to lower case, other ASCII but digits and letters to a space.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()

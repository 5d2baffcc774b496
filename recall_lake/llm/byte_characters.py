"""The printable character that byte-level vocabularies write for each byte."""

from __future__ import annotations

# Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]

# For str.translate over bytes decoded as Latin-1, and back.
BYTE_CHARACTERS = {byte: byte for byte in _PRINTABLE} | {byte: 256 + k for k, byte in enumerate(_OTHERS)}
CHARACTER_BYTES = {character: byte for byte, character in BYTE_CHARACTERS.items()}

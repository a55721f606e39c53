"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import os


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Bytes that print stand for themselves; the others take the code points
    from 256 on, in order.
    """
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printing)]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}

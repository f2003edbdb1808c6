"""Tokenizer vocabulary files, read once where the job is planned and sent along with its tasks."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path


def vocabulary_folder(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, or else what TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@cache
def vocabulary_text(folder: str, name: str) -> str:
    """One vocabulary file (1 to 2 MB)."""
    return Path(folder, name).read_text(encoding="utf-8")


@cache
def byte_letters() -> str:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in plain else next(others)) for byte in range(256))

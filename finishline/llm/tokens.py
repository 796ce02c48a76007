"""Reading token vocabularies: files of base64 tokens and their ranks."""

from __future__ import annotations

import base64
import os

#: The split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary's bytes, from ``folder`` or else the one that TOKENIZER_DIR names. Under 1 MB for 50,000 tokens."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}

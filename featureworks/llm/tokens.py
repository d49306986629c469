"""Token ids of texts by a byte-level vocabulary file, for operators that count or pack tokens."""

from __future__ import annotations

import base64
from functools import cache

import tiktoken

#: How the vocabulary files split a text before merging bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of one vocabulary file, loaded once per Python process."""
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=read_ranks(path),
                             special_tokens={})

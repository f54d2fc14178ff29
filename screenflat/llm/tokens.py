"""Token ids of whole texts by a byte-level vocabulary, word by word.

Most words of a corpus are repeats, and in this vocabulary no token crosses
the space before a word.  Each task therefore keeps the ids of words it has
seen and joins them.  Texts where that rule has exceptions (a space next to
other white space, the name of a special token) are encoded as a whole.
"""

from __future__ import annotations

import base64
import os
import re
import struct

import numpy as np

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_RUN = re.compile(r"\s | \s")
_MOST_WORDS = 400_000


class ByteTokens(dict):
    """Little-endian unsigned 32-bit ids by word (without its space)."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
        self._encoding = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def _encode(self, text: str, special: bool) -> bytes:
        found = self._encoding.encode(text, allowed_special="all") if special else self._encoding.encode_ordinary(text)
        return np.array(found, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MOST_WORDS:
            self.clear()
        self[word] = ids = struct.pack(f"<{len(found := self._encoding.encode_ordinary(' ' + word))}I", *found)
        return ids

    def encode(self, text: str, special: bool = True) -> bytes:
        """The ids of a whole text, four bytes each.  Without ``special``, the
        name of a special token is encoded like any other text."""
        if special and "<|endoftext|>" in text or _SPACE_RUN.search(text):
            return self._encode(text, special)
        first, *words = text.split(" ")
        return self._encode(first, special) + b"".join(map(self.__getitem__, words))

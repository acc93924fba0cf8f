"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import re
from functools import cache

import numpy as np
import pyarrow.fs
import tiktoken

# How the vocabulary's texts are cut before merging: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space around a space keeps texts from being cut there.
_WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")
_REMEMBERED = 400_000


class Encoder(dict):
    """Ids of a text as little-endian unsigned 32-bit integers.

    A text may be cut before any space between two words without changing its ids, so the ids of each such
    piece are remembered; texts repeat most of their words. An added token, such as the end-of-text marker, has one
    id wherever a text holds it; a text with one is never cut.
    """

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding
        self.added = list(encoding.special_tokens_set)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self[piece] = self._encode(piece)
        return ids

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _WIDE_SPACE.search(text) or any(token in text for token in self.added):
            return self._encode(text)
        first, *rest = text.split(" ")
        return b"".join([self[first], *[self[" " + piece] for piece in rest]]) if rest else self._encode(first)


@cache
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    """Vocabulary of a file of ``base64(token) rank`` lines; one per process.

    The added tokens are those of the tokenizer's ``.json`` file of the same name beside it.
    """
    filesystem, path = pyarrow.fs.FileSystem.from_uri(ranks_file)
    lines = filesystem.open_input_stream(path).read().splitlines()
    tokenizer = json.loads(filesystem.open_input_stream(path.removesuffix(".tiktoken") + ".json").read())
    return tiktoken.Encoding("bytes", pat_str=PATTERN,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)},
                             special_tokens={token["content"]: token["id"] for token in tokenizer["added_tokens"]})


def encoder(ranks_file: str) -> Encoder:
    """A new encoder for a vocabulary file. What it remembers goes with it, so a process that is reused stays small."""
    return Encoder(_encoding(ranks_file))

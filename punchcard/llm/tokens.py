"""Token ids of texts under a published byte-level vocabulary."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern that belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space next to another blank or to an end of the text.
ODD_BLANK = re.compile(r" \s|\s |\A | \Z")
# Words whose ids a process remembers.
REMEMBERED = 400_000


class Tokenizer:
    """Encodes texts to packed 16-bit ids.

    Where every space stands between two words, no token reaches over the start
    of a space, so a text is encoded word by word, and words are remembered.
    Other texts are encoded whole; the ids are the same."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        if len(ranks) >= 1 << 16:
            raise ValueError("the vocabulary does not fit 16-bit ids")
        self.end = len(ranks)  # the first free id ends a text
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(len(ranks), bool)
        self.opens[[r for t, r in ranks.items() if t.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), np.uint16).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if ODD_BLANK.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        new = list(set(rest).difference(self.known))
        if new:
            if len(self.known) > REMEMBERED:
                self.known = {}
                new = list(set(rest))
            ids = np.array(self.encoding.encode_ordinary(" " + " ".join(new)), np.uint16)
            starts = np.nonzero(self.opens[ids])[0].tolist()
            packed = ids.tobytes()
            self.known.update(zip(new, [packed[2 * a:2 * b] for a, b in zip(starts, [*starts[1:], len(ids)])]))
        return self._whole(first) + b"".join(map(self.known.__getitem__, rest))


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str) -> Tokenizer:
    """One tokenizer for each process and file."""
    return Tokenizer(ranks_file)

"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG = 10_000
#: White space as in the pattern's \s.  The pattern can't take runs of some hundred thousand.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG)


class Encoder:
    """Ids of texts; ``plain`` takes an end-of-text string inside a text as ordinary text."""

    def __init__(self, ranks: bytes, plain: bool = False):
        self._ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.end, self.plain = len(self._ranks), plain
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=self._ranks, special_tokens={END_OF_TEXT: self.end})

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        """Takes each text as one piece."""
        return tiktoken.Encoding("one-piece", pat_str="(?s:.+)", mergeable_ranks=self._ranks, special_tokens={})

    def _usual(self, text: str) -> np.ndarray:
        if self.plain:
            return np.array(self._bpe.encode_ordinary(text), np.uint32)
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    def encode(self, text: str | None) -> np.ndarray:
        """Null counts as empty.

        Long runs of white space are cut out first.  Such a run is one piece, but for its last
        character if a word follows, which may be part of that word's piece.
        """
        if not text:
            return np.empty(0, np.uint32)
        parts, at = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= LONG else ():
            alone = run.end() == len(text) or not self.plain and text.startswith(END_OF_TEXT, run.end())
            end = run.end() if alone else run.end() - 1
            parts += [self._usual(text[at : run.start()]), np.array(self._whole.encode_ordinary(text[run.start() : end]), np.uint32)]
            at = end
        return np.concatenate([*parts, self._usual(text[at:])]) if parts else self._usual(text)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file, read where the job starts and sent along with its tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()

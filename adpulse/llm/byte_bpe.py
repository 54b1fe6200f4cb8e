"""Byte-level BPE encoding from a ``tokenizers`` JSON file, for use inside Spark tasks."""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The pattern's look-ahead can't step through a million white-space characters: longer runs are cut out first.
LONG_TEXT = 500_000
_WHITE = r"[^\S\x1c-\x1f]"
_LONG_RUN = re.compile(rf"(?<!{_WHITE}){_WHITE}{{100000,}}")


def byte_symbols() -> dict[str, int]:
    """Printable stand-in character -> byte, as byte-level vocabularies write their tokens."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary at ``path`` with its special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = byte_symbols()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


class ByteEncoder:
    """Text -> ids as packed little-endian unsigned 32-bit integers.

    ``literal_specials`` encodes the text of special tokens as ordinary text.
    """

    def __init__(self, path: str, literal_specials: bool = False):
        self.path = path
        self.encoding = load_encoding(path)
        self.specials = [] if literal_specials else list(self.encoding.special_tokens_set)

    @cached_property
    def white_space(self) -> tiktoken.Encoding:
        """Takes a run of white space as one pre-token."""
        return load_encoding(self.path, r"\s+")

    def ids(self, text: str) -> list[int]:
        if any(s in text for s in self.specials):
            if len(text) < LONG_TEXT:
                return self.encoding.encode(text, allowed_special="all")
            parts = re.split("(" + "|".join(map(re.escape, self.specials)) + ")", text)
            return [i for k, part in enumerate(parts)
                    for i in ([self.encoding.encode_single_token(part)] if k % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return self.encoding.encode_ordinary(text)
        ids, at = [], 0
        for run in _LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last space belongs to the word after it
            ids += self.encoding.encode_ordinary(text[at:run.start()]) + self.white_space.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def encode(self, text: str) -> bytes:
        return array("I", self.ids(text)).tobytes()

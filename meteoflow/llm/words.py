"""Token ids of whole texts for word-based BPE vocabularies.

Such a tokenizer drops white space, so a text's ids are those of its white-space
separated chunks, one after the other. Most chunks recur: each is encoded once
and its ids are kept. Chunks in Latin script run through the merge loop of
``tiktoken`` with the file's own vocabulary; all others through ``tokenizers``.
"""

from __future__ import annotations

import json
from functools import cached_property
from struct import pack

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Chunks whose ids are kept in a worker before it starts afresh.
KEPT_CHUNKS = 250_000
WORD_END = "</w>"
# Never part of UTF-8, so it can stand for the end of a word.
END_BYTE = b"\xff"


def byte_letters() -> dict[str, int]:
    """Letter that stands for each byte in byte-level vocabularies, and its byte.

    Printable bytes stand for themselves; the others take the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def largest_id(tokenizer_file: str) -> int:
    """The largest id that the vocabulary of ``tokenizer_file`` can give."""
    with open(tokenizer_file, encoding="utf-8") as file:
        described = json.load(file)
    return max([*described["model"]["vocab"].values(), *(x["id"] for x in described["added_tokens"])])


class WordEncoder(dict):
    """Maps chunks of text to their ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        split = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        letters = byte_letters()
        special = {x["content"] for x in described["added_tokens"]}
        ranks = {}
        for token, number in described["model"]["vocab"].items():
            if token not in special:
                ends = len(token) > len(WORD_END) and token.endswith(WORD_END)
                core = token.removesuffix(WORD_END) if ends else token
                ranks[bytes(letters[x] for x in core) + END_BYTE * ends] = number
        self.merges = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.merge = self.merges._encode_single_piece

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The complete tokenizer, loaded when the first text needs it."""
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, equal to those of the tokenizer without special tokens."""
        # str.split also splits at these four, which the tokenizer takes as symbols.
        if any(x in text for x in "\x1c\x1d\x1e\x1f"):
            return self._whole(text)
        if len(self) > KEPT_CHUNKS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        # Before this letter, lower-casing and composing map one letter to one letter.
        if max(chunk) < "\u0130":
            chunk_low = chunk.lower()
            ids = []
            for word in (chunk_low,) if chunk_low.isalpha() else self.words(chunk_low):
                ids += self.merge(word.encode() + END_BYTE)
            found = pack(f"<{len(ids)}I", *ids)
        else:
            found = self._whole(chunk)
        self[chunk] = found
        return found

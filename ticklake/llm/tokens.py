"""Token ids of whole texts by a public tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

#: Unicode white space. The tokenizer never joins a word with the white space behind it, so texts fall apart there.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Words whose ids are remembered, and the longest of them.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64

#: The parts of a text that byte-level vocabularies merge bytes in: contractions, letters, digits, others, white space.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Latin text, on whose letters and digits all Unicode versions agree.
LATIN = re.compile("[\t-\u024f]*")


def byte_marks() -> dict[int, str]:
    """The character that stands for each byte: its own if it can be printed, else the next one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in printed else next(free)) for byte in range(0x100)}


MARKS = byte_marks()


class Encoder(dict):
    """Maps a text to its ids as little-endian unsigned 32-bit numbers; remembers the ids of recent words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        ids = self.merged(piece) if LATIN.fullmatch(piece) else self.whole(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def merged(self, piece: str) -> bytes:
        """The ids of a Latin word: its bytes merged without the tokenizer's outer steps, which take most of its time."""
        plain = piece[0] == " " and piece.isascii() and piece[1:].isalpha()  # as most words: surely one part
        if not plain and len(parts := PARTS.findall(piece)) > 1:
            return b"".join([self[part] for part in parts])  # words recur beside other punctuation
        return array("I", [token.id for token in self.model.tokenize(piece.encode().decode("latin-1").translate(MARKS))]).tobytes()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in self.marks):  # a special token may span white space
            return self.whole(text)
        return b"".join([self[piece] for piece in PIECE.findall(text)])


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python process."""
    return Encoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)

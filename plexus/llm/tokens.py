"""Token ids of whole texts, as packed bytes, from a ``tokenizers`` vocabulary file.

Most words of a corpus occur many times, so words are encoded once per worker
and looked up afterwards.  That gives the ids of ``Tokenizer.encode(text,
add_special_tokens=False)`` at a small part of its time.  Texts with characters
outside the Latin blocks, where lower-casing depends on the implementation, go
through the tokenizer itself, and so does everything when the file has another
structure than the one known here or the text may hold a special token.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Texts for which upper and lower case, letters and white space are beyond doubt.
_OTHER = re.compile("[^\x00-\x1b\x20-\x84\x86-ɏ‐-‧€]")


class Remembered(dict):
    """Results of ``compute`` by argument; keeps those of recent use, in bounded memory."""

    def __init__(self, compute: Callable, most: int = 220_000):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + i) for i, b in enumerate(rest)}


def _latin(kind: str) -> str:
    """The characters of one Unicode category among the Latin blocks, for a character class."""
    return "".join(re.escape(c) for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind)


class PackedTokenizer:
    """Encodes a text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.symbols = self.tokenizer.model, _byte_symbols()
        config = json.loads(definition)
        self.pattern = self._split_pattern(config)
        # Special tokens in a text become one id, in any case of letters where the file says so.
        special = "|".join(re.escape(t["content"]) for t in config.get("added_tokens") or [])
        self.special = re.compile(special, re.IGNORECASE) if special else None
        self.pieces = Remembered(self._encode_piece)
        self.words = Remembered(self._encode_word)

    @staticmethod
    def _split_pattern(config: dict) -> re.Pattern | None:
        normalizers = (config.get("normalizer") or {}).get("normalizers", [])
        steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if ([n["type"] for n in normalizers] != ["NFC", "Replace", "Lowercase"]
                or [s["type"] for s in steps] != ["Split", "ByteLevel"]
                or config["model"]["type"] != "BPE"):
            return None
        pattern = steps[0]["pattern"]["Regex"]
        return re.compile(pattern.replace(r"\p{L}", _latin("L")).replace(r"\p{N}", _latin("N")))

    def _encode_piece(self, piece: str) -> bytes:
        # Pieces of words hold no space, so printable ASCII stands for itself.
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(self.symbols)
        ids = [t.id for t in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        lowered = (text if text.isascii() else unicodedata.normalize("NFC", text)).lower()
        found = self.pattern.findall(lowered)
        return self.pieces[found[0]] if len(found) == 1 else b"".join(map(self.pieces.__getitem__, found))

    def forget(self) -> None:
        """Give back the memory of a finished partition."""
        for known in (self.words, self.pieces):
            known.clear()
            known.older = {}

    def encode(self, text: str) -> bytes:
        if self.pattern is None or _OTHER.search(text) or self.special and self.special.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, text.encode().split()))


@lru_cache(maxsize=2)
def packed_tokenizer(definition: str) -> PackedTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    return PackedTokenizer(definition)

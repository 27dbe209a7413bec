"""Token ids of whole texts, with the ids of frequent words remembered.

A tokenizer that cuts lower-cased text into words first, and then each word into
tokens by itself, gives what stands between two spaces the same ids everywhere. So a
worker looks these chunks up and tokenizes only new ones. That holds for texts of plain
European letters; any other text goes through the tokenizer as a whole.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Steps of a tokenizer file for which words are independent of each other.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The same words in the notation of Python, for texts without any `UNUSUAL` character:
# control and combining characters, signs such as ² that count as numbers but not as
# digits, letters that lower-case to several characters. `SPECIAL` begins special tokens.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
UNUSUAL = re.compile("[^\x00-\x1b\x20-±´-¸º»¿-įı-ɏ]")
SPECIAL = "<|"

ID = np.dtype("<u4")
REMEMBERED = 600_000
LONGEST = 32  # characters of a chunk that is remembered


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: its own where that is visible."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (byte for byte in range(0x100) if byte not in visible)
    return {byte: byte for byte in visible} | {byte: 0x100 + i for i, byte in enumerate(hidden)}


class _ChunkIds(dict):
    """Ids by chunk, as bytes. Computed when first asked for; the first ones, so mostly frequent chunks, are kept."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.characters = byte_characters()

    def __missing__(self, chunk: str) -> bytes:
        # The model alone does: a word of a lower-cased text needs no further preparation.
        spelled = (word.encode().decode("latin-1").translate(self.characters) for word in WORDS.findall(chunk))
        ids = b"".join(token.id.to_bytes(4, "little") for word in spelled for token in self.model.tokenize(word))
        if len(self) < REMEMBERED and len(chunk) <= LONGEST:
            self[chunk] = ids
        return ids


class TextTokens:
    """Tokenizes texts with the tokenizer of a file, which the driver alone reads."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.content = file.read()
        steps = json.loads(self.content)
        normalizers = [step["type"] for step in (steps["normalizer"] or {}).get("normalizers", [])]
        splits = [(s["type"], s.get("pattern")) for s in (steps["pre_tokenizer"] or {}).get("pretokenizers", [])]
        by_word = [("Split", {"Regex": WORD_PATTERN}), ("ByteLevel", None)]
        self.by_word = normalizers == NORMALIZERS and splits == by_word

    @cached_property
    def _known(self) -> _ChunkIds:
        """Built where it is used, and kept by a worker from task to task."""
        return _ChunkIds(Tokenizer.from_str(self.content))

    def ids(self, text: str, end: int) -> np.ndarray:
        """Token ids of `text`, followed by the id `end`."""
        last = np.array([end], ID).tobytes()
        if self.by_word and SPECIAL not in text and not UNUSUAL.search(text):
            found = map(self._known.__getitem__, text.lower().split())
            return np.frombuffer(b"".join(chain(found, (last,))), ID)
        found = self._known.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array([*found, end], ID)

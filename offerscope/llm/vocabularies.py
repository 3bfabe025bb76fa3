"""Tokenizers from vocabulary files, with the bytes that each of their tokens stands for.

Both kinds pickle as the content of their file, so executors need no file of their own.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor

#: How byte-level BPE splits text before merging: contractions, words, numbers, other signs and blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves; all other bytes, in order, have the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    Ids equal that library's; merging is done by ``tiktoken``, which is several times faster. It takes the
    ids as the order of merging, so files in which those differ are refused.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if set(token) <= letters.keys()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = [model["vocab"]["".join(pair)] for pair in pairs]
        split = spec["pre_tokenizer"]
        if (merged != sorted(merged) or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]
                or not all(bytes([b]) in ranks for b in range(256))):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer whose ids follow the order of merging")
        self._parts = ranks, {t: i for t, i in special.items() if t not in model["vocab"]}

    def __getstate__(self) -> dict:
        return {"_parts": self._parts}

    @cached_property
    def _library(self) -> tiktoken.Encoding:
        ranks, special = self._parts
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of ``text``. With ``special``, the names of special tokens in the text become those tokens."""
        return self._library.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())

    @cached_property
    def spelled(self) -> list[bytes]:
        """The bytes of every id; none for special tokens."""
        out = [b""] * self._library.n_vocab
        for token, i in self._parts[0].items():
            out[i] = token
        return out


class PieceVocabulary:
    """A SentencePiece model whose pieces stand for text with U+2581 for the space."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._proto = file.read()

    def __getstate__(self) -> dict:
        return {"_proto": self._proto}

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, to which the model adds a leading space."""
        return np.array(self._library.encode(text, num_threads=1), np.uint32)

    @cached_property
    def spelled(self) -> list[bytes]:
        """The bytes of every id; none for control pieces."""
        lib = self._library
        return [bytes([int(lib.id_to_piece(i)[3:5], 16)]) if lib.is_byte(i) else b"" if lib.is_control(i)
                else lib.id_to_piece(i).replace("▁", " ").encode() for i in range(lib.get_piece_size())]


def vocabulary_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

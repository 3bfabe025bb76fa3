"""SentencePiece BPE encoding and decoding, with the merges of many words done at once in NumPy."""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
#: Texts that a task turns into Python strings at once.
_ROWS = 250
_NONE = np.iinfo(np.int64).max
#: Characters of text that a task cuts into words at once, and words whose ids it remembers.
_AT_ONCE = 1 << 18
_REMEMBERED = 100_000


class PieceModel:
    """A BPE model file with byte fallback, identity normalisation and a leading space mark.

    Encoding follows the library's rule: of all neighbouring symbols whose joined text is a
    piece, the pair with the best score is merged first, the leftmost on a tie. Pieces hold space
    marks only at their start, so merges never cross from one word into the next.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.proto = file.read()
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.proto)
        plain = spec.normalizer_spec.name == "identity" and not spec.normalizer_spec.remove_extra_whitespaces
        if not (plain and spec.normalizer_spec.add_dummy_prefix and spec.trainer_spec.model_type == 2 and spec.trainer_spec.byte_fallback):
            raise ValueError("only BPE models with byte fallback, identity normalisation and a leading space are supported")
        if any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces if p.type == 1):
            raise ValueError("pieces with a space mark after other characters are not supported")

    def __getstate__(self) -> dict:
        return {"proto": self.proto}

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def _merges(self) -> dict[str, np.ndarray]:
        """Symbols are piece ids, then the characters that only stand inside pieces.

        ``pairs`` holds the sorted keys of all pairs that can merge, ``into`` the merged piece and
        ``rank`` its place by score. ``alone`` marks pieces that may go on merging at an equal or
        better rank than their own: of those, only the leftmost is merged in a round.
        """
        lib = self._library
        normal = [i for i in range(lib.get_piece_size())
                  if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        symbol = {lib.id_to_piece(i): i for i in normal}
        whole, size = list(symbol), lib.get_piece_size()
        for c in sorted({c for p in whole for c in p} - symbol.keys()):
            symbol[c] = size
            size += 1
        scores = np.zeros(size)
        scores[normal] = [lib.get_score(i) for i in normal]
        ranks = np.unique(-scores, return_inverse=True)[1]
        found = [(symbol[p[:i]] * size + symbol[p[i:]], symbol[p]) for p in whole for i in range(1, len(p))
                 if p[:i] in symbol and p[i:] in symbol]
        pairs, into = np.array(sorted(found), np.int64).T
        alone = np.zeros(size, bool)
        for part in (pairs // size, pairs % size):
            alone[part[ranks[into] <= ranks[part]]] = True
        chars = np.full(0x110000, -1, np.int64)
        for text, s in symbol.items():
            if len(text) == 1:
                chars[ord(text)] = s
        return {"pairs": pairs, "into": into, "rank": ranks[into].astype(np.int64), "alone": alone, "chars": chars,
                "size": np.int64(size), "pieces": np.int64(lib.get_piece_size())}

    @cached_property
    def _bytes(self) -> list[int]:
        return [self._library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    @cached_property
    def _breaks(self) -> bool:
        """True if no piece holds a line break, so that merges never cross one."""
        lib = self._library
        return not any("\n" in lib.id_to_piece(i) for i in range(lib.get_piece_size()))

    @cached_property
    def _pattern(self) -> re.Pattern:
        """Words with the spaces before them; line breaks that no piece holds stand alone."""
        single = "\n" if self._breaks else ""
        return re.compile(f"{SPACE}*[^{SPACE}{single}]+|{SPACE}+" + (f"|[{single}]" if single else ""))

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers.

        All words are one flat symbol array. In each round every word merges its best pair, at
        all places where it stands, and the array closes up; words without a pair left drop out.
        """
        m = self._merges
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        place, symbols = np.arange(len(codes)), m["chars"][codes]
        final = symbols.copy()
        open_ = np.ones(len(codes), bool)
        rank, into = self._look_up(symbols, word, np.arange(len(codes)))
        while True:
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(heads, append=len(word))) if len(word) else rank
            chosen = np.flatnonzero((rank == best) & (rank != _NONE))
            if not len(chosen):
                break
            runs = np.diff(chosen, prepend=-2) != 1
            nth = np.arange(len(chosen)) - np.maximum.accumulate(np.where(runs, np.arange(len(chosen)), 0))
            leftmost = np.diff(word[chosen], prepend=-1) != 0
            firsts = np.flatnonzero(leftmost)
            lone = np.repeat(np.logical_or.reduceat(m["alone"][into[chosen]], firsts), np.diff(firsts, append=len(chosen)))
            chosen = chosen[np.where(lone, leftmost, nth % 2 == 0)]
            symbols[chosen] = final[place[chosen]] = into[chosen]
            open_[place[chosen + 1]] = False
            changed = np.zeros(len(symbols), bool)
            changed[chosen] = True
            stay = best != _NONE
            stay[chosen + 1] = False
            symbols, word, place, rank, into, changed = (x[stay] for x in (symbols, word, place, rank, into, changed))
            changed[:-1] |= changed[1:]
            anew = np.flatnonzero(changed)
            rank[anew], into[anew] = self._look_up(symbols, word, anew)
        return self._ids(words, codes, final, open_)

    def _look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of the symbols at ``at`` with their right neighbours in the same word."""
        m, last = self._merges, len(symbols) - 1
        right = np.minimum(at + 1, last)
        fits = (at < last) & (word[at] == word[right]) & (symbols[at] >= 0) & (symbols[right] >= 0)
        keys = np.where(fits, symbols[at] * m["size"] + symbols[right], -1)
        found = np.minimum(np.searchsorted(m["pairs"], keys), len(m["pairs"]) - 1)
        return np.where(m["pairs"][found] == keys, m["rank"][found], _NONE), m["into"][found]

    def _ids(self, words: list[str], codes: np.ndarray, final: np.ndarray, open_: np.ndarray) -> list[bytes]:
        """Ids per word; characters that are no piece become the ids of their bytes."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        known = (final >= 0) & (final < self._merges["pieces"])
        kept = np.flatnonzero(open_)
        ids = final[kept].astype("<i4")
        stops = np.searchsorted(kept, ends).tolist()
        odd = np.flatnonzero(~known[kept])
        if len(odd):
            spelled = [[self._bytes[b] for b in chr(c).encode("utf-8", "replace")] for c in codes[kept[odd]].tolist()]
            sizes = np.ones(len(kept), np.int64)
            sizes[odd] = [len(s) for s in spelled]
            begins = np.cumsum(sizes) - sizes
            wide = np.repeat(ids, sizes)
            for at, s in zip(begins[odd].tolist(), spelled):
                wide[at : at + len(s)] = s
            stops = [int(x) for x in np.concatenate([begins, [len(wide)]])[stops]]
            ids = wide
        raw = ids.tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip([0, *stops[:-1]], stops)]

    def _cut(self, text: str) -> list[str]:
        """The words of a text, each with the spaces before it as marks."""
        if self._breaks and text[0] != " " and "  " not in text and SPACE not in text:
            return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")
        return self._pattern.findall(SPACE + text.replace(" ", SPACE))

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids end; none for a null or empty text."""
        ids: list[bytes] = []
        held, size = [], 0
        for i, text in enumerate(texts):
            held.append(self._cut(text) if text else [])
            size += len(text or "")
            if size >= _AT_ONCE or i == len(texts) - 1:
                new = list(set().union(*held) - self._known.keys())
                if len(self._known) + len(new) > _REMEMBERED:
                    self._known.clear()
                    new = list(set().union(*held))
                self._known.update(zip(new, self.merge_words(new) if new else []))
                ids += [b"".join(map(self._known.__getitem__, words)) for words in held]
                held, size = [], 0
        return np.frombuffer(b"".join(ids), "<i4"), np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)

    def encode(self, text: str | None) -> list[int]:
        """The ids of one text."""
        return self.encode_all([text])[0].tolist()

    @cached_property
    def _surfaces(self) -> list[bytes]:
        lib = self._library
        return [
            bytes([int(lib.id_to_piece(i)[3:5], 16)]) if lib.is_byte(i) else b"" if lib.is_control(i)
            else " ⁇ ".encode() if lib.is_unknown(i) else lib.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(lib.get_piece_size())
        ]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space that encoding puts in front."""
        raw = b"".join(map(self._surfaces.__getitem__, ids))
        if raw[:1] == b" " and not self._library.is_unknown(ids[0]):
            raw = raw[1:]
        return raw.decode("utf-8", "replace")


def default_model() -> PieceModel:
    """The 32k-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode(text: Column, model: PieceModel) -> Column:
    """Ids of each whole text as array<int>; an empty array for null and empty texts."""

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        parts = [model.encode_all(texts.slice(at, _ROWS).to_pylist()) for at in range(0, len(texts), _ROWS)]
        sizes = [np.diff(ends, prepend=0) for _, ends in parts]
        ends = np.cumsum(np.concatenate([[0], *sizes]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)]), pa.int32()))

    return of(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of each array of ids; empty for null and empty arrays."""

    @F.arrow_udf("string")
    def of(rows: pa.Array) -> pa.Array:
        return pa.array((model.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows), pa.string())

    return of(ids)

"""Token ids of whole texts, from a tokenizer file."""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: The id that ends every document.
END_ID = 0
#: Chunks that one Python worker remembers in each of two generations.
REMEMBERED_CHUNKS = 500_000
#: Texts that are cut and looked up together; more of them share more words.
TEXTS_ENCODED_AT_ONCE = 2000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_symbols() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for those from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: byte if byte in printable else next(others) for byte in range(256)}


def _members(values: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_BLANK = _members([*range(9, 14), *range(28, 33)])
_WORD = _members(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_MARK = _members(range(33, 127)) & ~_WORD
#: First bytes of characters that may be white space beyond ASCII.
_WIDE_BLANK = _members([0xC2, 0xE1, 0xE2, 0xE3])


def _after_wide_blank(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is white space beyond ASCII."""
    third, second, last = (raw[np.maximum(at - k, 0)].astype(np.int32) for k in (3, 2, 1))
    code = np.where(second == 0xC2, last, ((third & 15) << 12) | ((second & 63) << 6) | (last & 63))
    return np.isin(code, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def chunk_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places where joined UTF-8 texts may be cut without changing their ids.

    A byte-level tokenizer never joins white space to the character before it, nor a letter or
    digit to a mark behind it, nor a lone line end to what follows. ``starts`` has the places where
    texts begin.
    """
    if not len(raw):
        return np.zeros(0, np.int64)
    blank, before = _BLANK[raw], np.concatenate([[32], raw[:-1]])
    cut = ((raw == 32) | (raw == 10)) & ~_BLANK[before]
    wide = np.flatnonzero(cut & (before >= 128))
    cut[wide] = ~_after_wide_blank(raw, wide)
    cut |= _MARK[raw] & _WORD[before]
    cut[starts[starts < len(raw)]] = True
    lone = cut[:-1] & (raw[:-1] == 10) & ~blank[1:] & ~_WIDE_BLANK[raw[1:]]
    cut[1:] |= lone
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes whole texts with a byte-level tokenizer, asking it once per recurring chunk.

    Texts are cut into words and marks, and only the distinct ones of a slice are looked up. Chunks
    are remembered in two generations: when the young one is full it becomes the old one, and what
    is still in use moves back.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_CHUNKS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True     # their strings in a text are ordinary text
        self.remembered = remembered
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        self.symbols = _byte_symbols()
        self.merge = self.tokenizer.model.tokenize
        self.end = struct.pack("<I", END_ID)

    def _ids(self, chunk: bytes) -> bytes:
        if not chunk:
            return self.end
        text = chunk.decode("utf-8", "replace")
        if (text[1:] if text[0] == " " else text).isalpha():
            # Letters behind at most one space are one unit, which the merge model takes directly.
            ids = [t.id for t in self.merge(text.encode().decode("latin-1").translate(self.symbols))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        if len(self.young) > self.remembered:
            self.young, self.old = {}, self.young
        young, old = self.young, self.old
        found = list(map(young.get, chunks))
        for i, ids in enumerate(found):
            if ids is None:
                chunk = chunks[i]
                found[i] = young[chunk] = old.get(chunk) or self._ids(chunk)
        return found

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id, and where each text begins, with the end of the last."""
        joined = b"".join(texts)
        starts = np.cumsum([0, *map(len, texts)])
        cuts = chunk_starts(np.frombuffer(joined, np.uint8), starts)
        # Every text ends with an empty chunk, which stands for the end id.
        ends = np.searchsorted(cuts, starts[1:])
        offsets = np.append(np.insert(cuts, ends, starts[1:]), len(joined))
        chunks = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).dictionary_encode()
        coded = pa.array(self._look_up(chunks.dictionary.to_pylist()), pa.large_binary()).take(chunks.indices)
        bounds = np.frombuffer(coded.buffers()[1], np.int64)[np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])]
        return np.frombuffer(coded.buffers()[2] or b"", "<u4", bounds[-1] // 4), bounds // 4


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def encode_texts(path: str, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of UTF-8 texts in a row and the bounds of each text's own, null as an empty text."""
    return encoder(path).encode([t or b"" for t in texts])

"""Elias-Fano coding of ascending integers, with select."""

from __future__ import annotations

import numpy as np

#: Every so many values, the place of the value's bit is stored.
SAMPLE = 256


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Code ascending non-negative integers in about 2 + log2(range / count) bits each.

    The low bits of each value are stored as they are. The high bits are gaps in unary: value
    number i sets bit ``high(i) + i``. ``samples`` holds the place of every 256th such bit.
    """
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // n).bit_length() - 1) if n else 0
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    high[places] = 1
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return {"shape": np.array([n, width], np.int64), "low": np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
            "high": np.packbits(high, bitorder="little"), "samples": places[::SAMPLE].astype(np.int64)}


def _low(code: dict[str, np.ndarray], first: int, last: int) -> np.ndarray:
    width = int(code["shape"][1])
    a, b = first * width, last * width
    bits = np.unpackbits(code["low"][a // 8:(b + 7) // 8], bitorder="little")[a % 8:a % 8 + b - a]
    return bits.reshape(last - first, width) @ (1 << np.arange(width, dtype=np.int64))


def decode(code: dict[str, np.ndarray], first: int = 0, last: int | None = None) -> np.ndarray:
    """The values from number ``first`` to before number ``last``, reading only the bits between the nearest samples."""
    last = int(code["shape"][0]) if last is None else last
    if first >= last:
        return np.zeros(0, np.int64)
    after = (last - 1) // SAMPLE + 1
    near = int(code["samples"][first // SAMPLE])
    end = int(code["samples"][after]) if after < len(code["samples"]) else 8 * len(code["high"])
    bits = np.unpackbits(code["high"][near // 8:end // 8 + 1], bitorder="little")[near % 8:]
    places = near + np.flatnonzero(bits)[first % SAMPLE:first % SAMPLE + last - first]
    return (places - np.arange(first, last) << int(code["shape"][1])) + _low(code, first, last)


def select(code: dict[str, np.ndarray], i: int) -> int:
    """Value number ``i``."""
    return int(decode(code, i, i + 1)[0])

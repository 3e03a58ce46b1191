"""Range asymmetric numeral system with one static table and many interleaved lanes."""

from __future__ import annotations

import numpy as np

SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 4096
#: A lane codes at least this many symbols, so that its final state costs little.
LEAST_STEPS = 256


def shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**SCALE, none of them zero."""
    total = 1 << SCALE
    if len(counts) > total:
        raise ValueError(f"a table has at most {total} symbols")
    room = total - len(counts)
    scaled = 1 + (counts * (room / max(1, counts.sum()))).astype(np.int64)
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return scaled


class Coder:
    """Encodes and decodes arrays of symbols below ``len(table)``; each result stands alone."""

    def __init__(self, table: np.ndarray) -> None:
        self.share = table.astype(np.uint64)
        self.first = (np.cumsum(table) - table).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def encode(self, symbols: np.ndarray) -> bytes:
        """The lanes' states, then the words that decoding reads in order."""
        lanes = max(1, min(LANES, len(symbols) // LEAST_STEPS))
        state = np.full(lanes, LOW, np.uint64)
        share, first = self.share[symbols], self.first[symbols]
        words = [np.zeros(0, np.uint32)]
        for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
            f, x = share[at : at + lanes], state[: len(symbols) - at]
            full = x >= f << np.uint64(63 - SCALE)
            words.append(x[full].astype(np.uint32))
            x[full] >>= WORD
            high, rest = np.divmod(x, f)
            x[:] = (high << np.uint64(SCALE)) + rest + first[at : at + lanes]
        return state.astype("<u8").tobytes() + np.concatenate(words[::-1]).astype("<u4").tobytes()

    def decode(self, data: bytes, size: int) -> np.ndarray:
        lanes = max(1, min(LANES, size // LEAST_STEPS))
        state = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64)
        found, read = np.zeros(size, np.uint32), 0
        for at in range(0, size, lanes):
            x = state[: size - at]
            slot = x & np.uint64((1 << SCALE) - 1)
            symbol = self.symbol[slot]
            found[at : at + lanes] = symbol
            x[:] = self.share[symbol] * (x >> np.uint64(SCALE)) + slot - self.first[symbol]
            short = np.flatnonzero(x < LOW)
            x[short] = (x[short] << WORD) | words[read : read + len(short)]
            read += len(short)
        if read != len(words) or (state != LOW).any():
            raise ValueError("token data ends in a wrong state")
        return found

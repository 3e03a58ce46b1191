"""Logistic context mixing over the bits of words.

A word is written as bits.  One that training texts hold more than once is written as its
number, common words first and in fewer bits.  Any other is spelled out, byte by byte.  Each bit
is predicted from hashed contexts: what is written of the word so far, alone and together with
the word before it, the kind of document, or both.  A gate picks the weights that mix the
predictions, by how well their contexts are known.  A last table refines the mixed value from
what it turned out to mean before.

Equal words after the same word in the same kind of document cost the same everywhere, so each
such case is counted, learned from and scored once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CONTEXTS = 4
STEPS = 24
#: A context counts as much as the wider one before it once it was met this often.
PRIOR = np.float32(1)
#: Writing a number, its last bits, or a spelled byte; each with how well two contexts are known.
GATES = 3 * 16
#: Weights move after each group of this many cases.
GROUP = 20_000
#: Spelled bytes are read in pieces of this many.
PIECE = 1 << 18
SPELLED = 31
SPACE = 32
FACTOR, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x94D049BB133111EB)
SALTS = np.random.default_rng(1).integers(1, 1 << 63, (CONTEXTS, 1), np.uint64)


class Cases(NamedTuple):
    """Words with what stands around them; ``number`` is 0 for words to be spelled."""

    words: list[str]
    number: np.ndarray
    kind: np.ndarray
    before: np.ndarray
    times: np.ndarray

    def slice(self, at: int, size: int) -> Cases:
        return Cases(*(column[at : at + size] for column in self))


class Bits(NamedTuple):
    """One bit of many cases: whose it is, where its contexts' counts lie, its phase, and the bit."""

    owner: np.ndarray
    slots: np.ndarray
    phase: int
    bit: np.ndarray


def places(contexts: list[np.ndarray], slots: int) -> np.ndarray:
    """Where the counts of each context lie, in one table of ``slots``, a power of two, for each of them."""
    found = (np.stack(contexts) + SALTS) * FACTOR
    found = (found ^ found >> np.uint64(32)) * SECOND
    return (found >> np.uint64(32) & np.uint64(slots - 1)).view(np.int64) + np.arange(CONTEXTS)[:, None] * slots


def write_bits(cases: Cases, slots: int) -> Iterator[Bits]:
    """All bits of all cases."""
    kind, before = cases.kind.astype(np.uint64) << np.uint64(40), cases.before.astype(np.uint64) << np.uint64(48)

    def around(path: np.ndarray, owner: np.ndarray) -> np.ndarray:
        path = path.astype(np.uint64) * SECOND
        k, b = kind[owner] * FACTOR, before[owner] * FACTOR
        return places([path, path ^ k, path ^ b, path ^ k ^ b * SECOND], slots)

    owner = np.arange(len(cases.number))
    size = np.where(cases.number > 0, np.frexp(cases.number.astype(np.float64))[1] - 1, SPELLED).astype(np.int64)
    for step in range(4, -1, -1):
        yield Bits(owner, around((size | 32) >> (step + 1), owner), 0, size >> step & 1)
    number, size = cases.number, np.where(cases.number > 0, size, 0)
    for step in range(size.max(initial=0)):
        owner = np.flatnonzero(size > step)
        rest = size[owner] - step
        path = number[owner] >> rest
        yield Bits(owner, around(path + (size[owner] + 1 << 40), owner), 1, number[owner] >> rest - 1 & 1)
    yield from spell(cases, kind, slots)


def spell(cases: Cases, kind: np.ndarray, slots: int) -> Iterator[Bits]:
    """The bits of the words that have no number, each word with a space at its end."""
    owners = np.flatnonzero(cases.number == 0)
    spelled = [cases.words[k].encode() + b" " for k in owners]
    data = np.frombuffer(b" " * CONTEXTS + b"".join(spelled), np.uint8)
    owners = np.repeat(owners, [len(word) for word in spelled])
    for at in range(0, len(owners), PIECE):
        owner = owners[at : at + PIECE]
        end = at + CONTEXTS + len(owner)
        last, inside = [np.zeros(len(owner), np.uint64)], np.ones(len(owner), bool)
        for back in range(1, CONTEXTS + 1):
            letter = data[at + CONTEXTS - back : end - back]
            last.append(last[-1] + (np.where(inside, letter, 0).astype(np.uint64) << np.uint64(8 * back)))
            inside = inside & (letter != SPACE)
        current = data[at + CONTEXTS : end].astype(np.int64)
        for step in range(7, -1, -1):
            path = ((current | 256) >> (step + 1)).astype(np.uint64) + np.uint64(1 << 63)
            contexts = [(path + letters) * SECOND for letters in last[1:]]
            contexts[1] ^= kind[owner] * FACTOR
            yield Bits(owner, places(contexts, slots), 2, current >> step & 1)


def count_bits(cases: Cases, counts: np.ndarray) -> None:
    """Add how often a zero and a one followed each context to ``counts``, a flat table of pairs."""
    slots = len(counts) // (2 * CONTEXTS)
    for bits in write_bits(cases, slots):
        np.add.at(counts, (bits.slots * 2 + bits.bit).ravel(), np.tile(cases.times[bits.owner].astype(counts.dtype), CONTEXTS))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def predict(both: np.ndarray, phase: int) -> tuple[np.ndarray, np.ndarray]:
    """(one prediction for each context, gate) from the zeros and ones counted before.

    A context that was rarely met mostly follows the wider one before it.
    """
    zeros, ones = both[..., 0], both[..., 1]
    met, found, p = zeros + ones, np.empty(ones.shape, np.float32), np.float32(0.5)
    for k in range(CONTEXTS):
        p = (ones[k] + PRIOR * p) / (met[k] + PRIOR)
        found[k] = p
    known = (met[2:] >= 1).astype(np.int64) + (met[2:] >= 4) + (met[2:] >= 32)
    found = found.clip(np.float32(1e-6), np.float32(1 - 1e-6))
    return np.log(found / (1 - found)), phase * 16 + known[0] * 4 + known[1]


def refined_place(mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return gate * STEPS + ((mixed + 12) / 24 * (STEPS - 1)).round().astype(np.int64)


def learn_mix(cases: Cases, counts: np.ndarray) -> np.ndarray:
    """Weights times bits seen, bits seen, and refinements: sums that tasks can add up.

    Each case is predicted from counts without one of its own occurrences.
    """
    pairs, slots = counts.reshape(-1, 2), len(counts) // (2 * CONTEXTS)
    weights = np.full((GATES, CONTEXTS), 0.25)
    curves = np.tile(np.eye(CONTEXTS) * 10, (GATES, 1, 1))
    seen, refined = np.zeros(GATES), np.zeros((2, GATES * STEPS))
    for at in range(0, len(cases.words), GROUP):
        group = cases.slice(at, GROUP)
        for owner, spots, phase, bit in write_bits(group, slots):
            times = group.times[owner]
            both = pairs.take(spots, 0)
            both[..., 0] -= 1 - bit
            both[..., 1] -= bit
            x, gate = predict(both.clip(0), phase)
            mixed = sum(row * w[gate] for row, w in zip(x, weights.T, strict=True)).clip(-12, 12)
            p = squash(mixed)
            missed, bend = (bit - p) * times, p * (1 - p) * times
            # Gates are looked at one by one, as each phase has few of them.
            for g in np.unique(gate):
                own = gate == g
                rows = x[:, own]
                curves[g] += (rows * bend[own]) @ rows.T
                weights[g] += np.linalg.solve(curves[g], rows @ missed[own])
            where = refined_place(mixed, gate)
            refined += [np.bincount(where, bit * times, GATES * STEPS), np.bincount(where, times, GATES * STEPS)]
            seen += np.bincount(gate, times, GATES)
    return np.concatenate([(weights * seen[:, None]).ravel(), seen, refined.ravel()])


class Mixer:
    """The probability of cases, from counts of contexts and the summed results of ``learn_mix``."""

    def __init__(self, counts: np.ndarray, learned: np.ndarray) -> None:
        weights, seen, refined = np.split(learned, [GATES * CONTEXTS, GATES * (CONTEXTS + 1)])
        self.pairs = counts.reshape(-1, 2)
        self.weights = np.where(seen[:, None] > 0, weights.reshape(GATES, -1) / seen.clip(1)[:, None], 0.25)
        ones, both = refined.reshape(2, -1)
        # Rare values mean what they say.
        start = np.tile(squash(np.linspace(-12, 12, STEPS)), GATES)
        self.refined = (ones + 20 * start) / (both + 20)

    def log10(self, cases: Cases) -> np.ndarray:
        """The log10 probability of each case."""
        total = np.zeros(len(cases.words))
        for owner, slots, phase, bit in write_bits(cases, len(self.pairs) // CONTEXTS):
            x, gate = predict(self.pairs.take(slots, 0), phase)
            mixed = sum(row * w[gate] for row, w in zip(x, self.weights.T, strict=True)).clip(-12, 12)
            p = ((squash(mixed) + self.refined[refined_place(mixed, gate)]) / 2).clip(1e-6, 1 - 1e-6)
            total += np.bincount(owner, np.log10(np.where(bit == 1, p, 1 - p)), len(total))
        return total

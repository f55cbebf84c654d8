"""SetSketch registers of hashed sets: exponentially spaced truncated minima.

Each element draws one value from every ``REGISTERS``-th slice of an exponential distribution, in
rising order, and offers them to the registers in an order of its own. A register keeps the least
value it was offered, as a step on a logarithmic scale. A set's registers are the greater of those of
its parts, so sketches merge, and two sets agree in a register about as often as they share elements.
As values rise, an element stops once all registers of its set hold less than it can still offer.
"""

from __future__ import annotations

import numpy as np

from encore.llm.words import mix

REGISTERS = 256
BASE = 1.001
RATE = 20.0


def sketch(owner: np.ndarray, hashes: np.ndarray, n_sets: int) -> np.ndarray:
    """Registers (n_sets x REGISTERS, unsigned 16-bit) of sets whose elements are ``hashes``."""
    least = np.ones((n_sets, REGISTERS))
    flat = least.reshape(-1)
    keys = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    for k in range(REGISTERS):
        if not len(owner):
            break
        draw = mix(hashes + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)
        value = (k + draw * 2.0**-53) / REGISTERS
        np.minimum.at(flat, owner * REGISTERS + _register(keys, k), value)
        open_ = (least.max(axis=1) > (k + 1) / REGISTERS)[owner]
        if not open_.all():
            owner, hashes, keys = owner[open_], hashes[open_], keys[open_]
    steps = 1 - np.log(-np.log1p(-np.minimum(least, 1 - 1e-16)) / RATE) / np.log(BASE)
    return np.clip(np.floor(steps), 0, 65535).astype(np.uint16)


def _register(keys: np.ndarray, k: int) -> np.ndarray:
    """The register that each element offers its k-th value to: a permutation for each key."""
    a, b, c, d = ((keys >> np.uint64(s)).astype(np.uint8) for s in (0, 8, 16, 24))
    at = (a ^ np.uint8(k)) * (b | np.uint8(1))
    at = (at ^ (at >> np.uint8(4))) * (c | np.uint8(1))
    return (at ^ (at >> np.uint8(3)) ^ d).astype(np.int64)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """One hash (n_sets x bands) for every ``rows`` registers in a row."""
    bands = registers.shape[1] // rows
    cut = registers[:, :bands * rows].reshape(len(registers), bands, rows).astype(np.uint64)
    out = np.broadcast_to(np.arange(bands, dtype=np.uint64), cut.shape[:2]).copy()
    for i in range(rows):
        out = mix(out * np.uint64(0x2545F4914F6CDD1D) + cut[:, :, i])
    return out


def joint_jaccard(greater: np.ndarray, less: np.ndarray, n_a: np.ndarray,
                  n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of sets a and b, given their sizes and in how many
    registers a's value is greater and less than b's."""
    u = n_a / (n_a + n_b)
    v = 1 - u
    equal = REGISTERS - greater - less
    c = (BASE - 1) / BASE

    def slope(j):
        x, y = u - v * j, v - u * j
        p, q = -np.log1p(-c * x) / np.log(BASE), -np.log1p(-c * y) / np.log(BASE)
        dp, dq = (-w * c / (1 - c * z) / np.log(BASE) for w, z in ((v, x), (u, y)))
        tiny = 1e-12
        return (greater * dp / np.maximum(p, tiny) + less * dq / np.maximum(q, tiny)
                - equal * (dp + dq) / np.maximum(1 - p - q, tiny))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):
        middle = (low + high) / 2
        rising = slope(middle) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2

"""SHA-256 over many messages at once, with states that can be kept and resumed.

``hashlib`` can copy a running hash but not store it. Here a running hash is an
array of eight 32-bit words, so that a table can hold it. Messages are rows of
whole 64-byte blocks, which is what hex digests are.
"""

from __future__ import annotations

import math
from bisect import bisect_right

import numpy as np

_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, math.isqrt(n) + 1))]


def _fraction_bits(prime: int, degree: int) -> int:
    """The first 32 bits behind the point of a prime's square or cube root."""
    scaled = prime << 32 * degree
    return (bisect_right(range(1 << 40), scaled, key=lambda root: root**degree) - 1) & 0xFFFFFFFF


#: What the standard starts from, and adds in each of its 64 rounds.
START = np.array([_fraction_bits(p, 2) for p in _PRIMES[:8]], np.uint32)
ROUNDS = np.array([_fraction_bits(p, 3) for p in _PRIMES], np.uint32)

_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _turned(x: np.ndarray, *turns: int) -> np.ndarray:
    """``x`` rotated right by each of ``turns``, the results combined by xor."""
    out = np.zeros_like(x)
    for n in turns:
        out ^= (x >> np.uint32(n)) | (x << np.uint32(32 - n))
    return out


def resume(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states, rows of 8 words, after one more block each, rows of 16 words."""
    window = list(np.ascontiguousarray(blocks.T))
    a, b, c, d, e, f, g, h = states.T
    for i, constant in enumerate(ROUNDS):
        if i >= 16:
            early, late = window[1], window[14]
            window.append(window[0] + (_turned(early, 7, 18) ^ early >> np.uint32(3))
                          + window[9] + (_turned(late, 17, 19) ^ late >> np.uint32(10)))
            window.pop(0)
        added = window[min(i, 15)] + constant + h + _turned(e, 6, 11, 25) + (e & f ^ ~e & g)
        mixed = _turned(a, 2, 13, 22) + (a & b ^ a & c ^ b & c)
        a, b, c, d, e, f, g, h = added + mixed, a, b, c, d + added, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def finish(states: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """The digests, rows of 8 words, of messages of ``n_blocks`` whole blocks."""
    end = np.zeros((len(states), 16), np.uint32)
    end[:, 0] = 1 << 31
    end[:, 15] = n_blocks * 512
    return resume(states, end)


def words(digests: bytes) -> np.ndarray:
    """Digests or states stored one after another, as rows of 8 words."""
    return np.frombuffer(digests, ">u4").astype(np.uint32).reshape(-1, 8)


def stored_bytes(rows: np.ndarray) -> bytes:
    """What ``words`` reads."""
    return rows.astype(">u4").tobytes()


def hex_blocks(digests: np.ndarray) -> np.ndarray:
    """Each digest in lower-case hex, which fills one block."""
    digits = np.frombuffer(stored_bytes(digests), np.uint8)
    text = _HEX[np.stack([digits >> 4, digits & 15], axis=1)]
    return np.frombuffer(text.tobytes(), ">u4").astype(np.uint32).reshape(-1, 16)

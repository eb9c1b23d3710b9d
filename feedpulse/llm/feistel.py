"""A keyed permutation of the integers below an arbitrary bound, built on a Feistel network."""

import hashlib
from dataclasses import dataclass, field

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Arranges an integer range into one keyed cycle and shifts values ``step`` positions along it.

    Unlike a plain permutation, stepping along a cycle has no fixed points. A step of -1 inverts a
    step of 1.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def move(self, value: int, size: int, tweak: str, block: int = 0) -> int:
        """Shift ``value`` by ``step`` positions along the keyed cycle over ``range(size)``.

        Each ``tweak``, and each ``block`` of a long input, uses a separate cycle.
        """
        seed = hashlib.blake2b(
            f"{tweak}{block or ''}/{size:x}/".encode() + self.key
        ).digest()
        position = _permute(value, size, seed, range(_NUM_ROUNDS))
        return _permute(
            (position + self.step) % size, size, seed, range(_NUM_ROUNDS)[::-1]
        )


def _permute(value: int, size: int, seed: bytes, rounds: range) -> int:
    """Encrypt over the next even power of two, cycle-walking until the result is below ``size``."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    half_bytes = (half_bits + 7) // 8
    while True:
        left, right = value >> half_bits, value & mask
        for round_idx in rounds:
            digest = hashlib.shake_256(
                seed + bytes([round_idx]) + right.to_bytes(half_bytes)
            ).digest(half_bytes)
            left, right = right, left ^ (int.from_bytes(digest) & mask)
        value = right << half_bits | left
        if value < size:
            return value

"""A keyed permutation of the integers below any bound, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

ROUNDS = 10
MIN_KEY_BYTES = 16

Symbol = TypeVar("Symbol")


@dataclass(frozen=True)
class Permutation:
    """Maps each value to its successor in a keyed ordering of its domain, avoiding fixed points.

    Each ``domain`` name has its own ordering. Set ``backwards`` to apply the inverse mapping.
    """

    key: bytes = field(repr=False)
    backwards: bool = False

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"the key needs {MIN_KEY_BYTES} bytes at least")

    def number(self, domain: str, value: int, size: int) -> int:
        """Permute an integer in the range 0 to ``size - 1``."""
        modulus = math.isqrt(size - 1) + 1
        prefix = b"%d:%b:%b:%d:" % (len(self.key), self.key, domain.encode(), size)
        keyed_hash = hashlib.shake_256(prefix)

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(b"%d:%d" % (round_index, half))
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16), "big")

        # Cycle walking: the network permutes modulus**2 values, a superset of the domain, so
        # re-encrypt until the result is in range.
        while True:
            left, right = divmod(value, modulus)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            if (value := left * modulus + right) < size:
                break
        value = (value + (-1 if self.backwards else 1)) % size
        while True:
            left, right = divmod(value, modulus)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            if (value := left * modulus + right) < size:
                return value

    def symbols(
        self,
        domain: str,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
    ) -> list[Symbol]:
        """Permute a sequence as one mixed-radix integer, preserving each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(domain, value, math.prod(map(len, alphabets)))
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]

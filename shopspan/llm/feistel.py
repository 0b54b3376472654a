"""Keyed permutations of any finite domain, using a Feistel network on integers.

The network is the FE2 construction of Bellare et al., "Format-Preserving Encryption" (2009), with
keyed BLAKE2b as its round function and cycle walking to fit the domain exactly.
"""

import hashlib
import math
from collections.abc import Sequence

_NUM_ROUNDS = 12


class FeistelPermutation:
    """A keyed permutation with no fixed points. Set ``backwards`` to get its inverse."""

    def __init__(self, secret: bytes, backwards: bool = False):
        self._key = hashlib.blake2b(secret).digest()
        self._step = -1 if backwards else 1

    def of_number(self, number: int, domain_size: int, tweak: str) -> int:
        """Permute a number in ``range(domain_size)``. Each ``tweak`` has its own permutation."""
        # Encrypt, shift by one and decrypt, so that no value maps to itself.
        encrypted = self._walk(number, domain_size, tweak, backwards=False)
        return self._walk(
            (encrypted + self._step) % domain_size, domain_size, tweak, backwards=True
        )

    def of_choices(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a mixed-radix value made up of one symbol from each of ``alphabets``."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.of_number(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _walk(self, number: int, domain_size: int, tweak: str, backwards: bool) -> int:
        modulus = math.isqrt(domain_size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.blake2b(
            f"{tweak}:{domain_size:x}:".encode(), key=self._key
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(bytes([round_index]) + half.to_bytes(num_bytes))
            return int.from_bytes(
                hashlib.shake_256(hasher.digest()).digest(num_bytes + 8)
            )

        while True:
            left, right = divmod(number, modulus)
            if backwards:
                for round_index in reversed(range(_NUM_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_NUM_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            number = left * modulus + right
            if number < domain_size:
                return number

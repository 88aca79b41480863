"""Format-preserving encryption on small domains: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
from collections.abc import Callable, Sequence
from math import isqrt, prod

_ROUNDS = 10
_SPARE_BYTES = 16


class FormatPreservingCipher:
    """Encrypts values while preserving their format. With ``inverse``, decrypts values encrypted with the same key.

    A ``tweak`` identifies the format, and each tweak selects an independent permutation.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def _shift(
        self, tweak: str, round_no: int, other_half: int, domain_size: int
    ) -> int:
        keyed_hash = hashlib.shake_256(
            self._key + f"{tweak}|{domain_size}|{round_no}|{other_half}".encode()
        )
        return int.from_bytes(
            keyed_hash.digest(domain_size.bit_length() // 8 + _SPARE_BYTES)
        )

    def _feistel(self, value: int, domain_size: int, tweak: str, direction: int) -> int:
        """Apply the keyed permutation of ``range(domain_size)`` to a value, or its inverse if ``direction`` is -1."""
        width = isqrt(domain_size - 1) + 1
        moduli = (-(-domain_size // width), width)
        while True:
            halves = list(divmod(value, width))
            for round_no in range(_ROUNDS)[::direction]:
                side = round_no % 2
                halves[side] = (
                    halves[side]
                    + direction
                    * self._shift(tweak, round_no, halves[1 - side], domain_size)
                ) % moduli[side]
            if (value := halves[0] * width + halves[1]) < domain_size:
                return value

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``range(domain_size)``, mapping each value to its successor in keyed order to avoid fixed points."""
        rank = self._feistel(value, domain_size, tweak, 1) + (
            -1 if self._inverse else 1
        )
        return self._feistel(rank % domain_size, domain_size, tweak, -1)

    def symbols(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] | None = None,
    ) -> list:
        """Permute sequences with one symbol per alphabet. If the input satisfies ``is_valid``, so does the result."""
        value, domain_size = 0, prod(map(len, alphabets))
        for symbol, alphabet in zip(reversed(symbols), reversed(alphabets)):
            value = value * len(alphabet) + alphabet.index(symbol)
        while True:
            quotient = value = self.number(value, domain_size, tweak)
            result = []
            for alphabet in alphabets:
                quotient, index = divmod(quotient, len(alphabet))
                result.append(alphabet[index])
            if not is_valid or is_valid(result):
                return result

"""Checksum validation to distinguish real credentials from false positives."""

from functools import reduce
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

# The alphabet of each encoding, ordered by digit value.
BASE62 = digits + ascii_uppercase + ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _number(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the Base62 CRC-32 of the payload after ``_``."""
    body = token.partition("_")[2]
    return _number(body[-6:], BASE62) == crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check whether the last four decoded bytes match the start of the payload's double SHA-256."""
    value = _number(token, BASE58)
    leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    data = value.to_bytes(leading_zeros + (value.bit_length() + 7) // 8)
    return sha256(sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Verify the Bech32 checksum over the prefix and data part, separated by the last ``1``."""
    prefix, _, body = token.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(character), 32) for character in prefix))
    checksum = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, body)):
        overflow, checksum = divmod(checksum * 32 + value, 2**30)
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (overflow >> bit & 1)
    return checksum == 1

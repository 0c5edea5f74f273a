"""Pseudonymisation using keyed hashing."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block size and pad bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonymise(identifier: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `identifier` keyed with `secret`, or null for null input.

    The key is embedded in the query plan, so treat query plans and event logs as being as sensitive as the secret.
    """
    if not secret:
        raise ValueError("Pseudonyms need a non-empty secret.")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )

    def keyed_hash(pad: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)

    return keyed_hash(
        _OUTER_PAD, F.unhex(keyed_hash(_INNER_PAD, identifier.cast("binary")))
    )

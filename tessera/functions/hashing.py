"""Seeded, partition-independent hashing for sampling and splitting.

A row's draw is the first 8 hex digits of ``md5("<seed>:<k1>[:<k2>...]")`` read
as an unsigned 32-bit integer.  It depends only on the seed and the key text,
never on row order or partitioning, and any SQL engine with md5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that one round of SHA-256 takes in.
_BLOCK = 64

#: Size of the hash space, 2^32.
SPACE = 1 << 32


def seeded_md5(seed: int, *keys) -> Column:
    """Hexadecimal digest of the key columns under ``seed``."""
    parts = [F.lit(f"{seed}")]
    for k in keys:
        parts += [F.lit(":"), (F.col(k) if isinstance(k, str) else k).cast("string")]
    return F.md5(F.concat(*parts))


def seeded_u32(seed: int, *keys) -> Column:
    """Unsigned 32-bit draw for the key columns under ``seed``."""
    return F.conv(F.substring(seeded_md5(seed, *keys), 1, 8), 16, 10).cast("long")


def fraction_cut(fraction: float) -> int:
    """Threshold below which a draw falls with probability ``fraction``."""
    import math

    return int(math.ceil(fraction * SPACE))


def keyed_digest(c, secret: str) -> Column:
    """HMAC-SHA256 of a text as hexadecimal digits: equal texts agree, and only who has ``secret`` can repeat it."""
    import hashlib

    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = (F.col(c) if isinstance(c, str) else c).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)

"""Checksums and deterministic random values."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(*columns: str) -> Column:
    """Return a signed 64-bit hash of the columns' values.

    Spark's hashes skip nulls, so each value is hashed with a null flag. Otherwise a value could
    move into an adjacent null column without changing the hash.
    """
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def checksum(*columns: str) -> Column:
    """Return a signed 32-bit checksum of the columns' values."""
    return F.shiftright(content_hash(*columns), 32).cast("int")


@dataclass(frozen=True, eq=False)
class DeterministicRandom:
    """Random values that depend only on a seed, a row key and a stream name.

    Unlike `rand(seed)`, they are stable across repartitioning and task retries. Streams with
    different names are independent.
    """

    seed: int
    key: Column

    def bits(self, name: str) -> Column:
        """Return a uniform signed 64-bit integer."""
        digest = blake2b(f"{self.seed}:{name}".encode(), digest_size=8).digest()
        salt = F.lit(int.from_bytes(digest, "big", signed=True))
        return F.xxhash64(salt, self.key.cast("bigint"), salt)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a uniform integer between `low` and `high`, inclusive."""
        if high < low:
            raise ValueError(f"cannot draw {name} from the empty range {low}..{high}")
        return F.pmod(self.bits(name), F.lit(high - low + 1)) + low

    def unit(self, name: str) -> Column:
        """Return a uniform double in [0, 1)."""
        return F.shiftrightunsigned(self.bits(name), 11) / float(1 << 53)

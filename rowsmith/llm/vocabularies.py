"""Broadcast a vocabulary file to the executors and parse it once per Python worker."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from pathlib import Path
from typing import Generic, TypeVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

Parsed = TypeVar("Parsed")


@dataclass(frozen=True)
class BroadcastVocabulary(Generic[Parsed]):
    """A broadcast vocabulary file of a few megabytes that only needs to exist on the driver."""

    parse: Callable[[bytes], Parsed]
    digest: bytes
    content: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls, path: str, parse: Callable[[bytes], Parsed]
    ) -> BroadcastVocabulary[Parsed]:
        """Broadcast a local file, validating it with `parse` to fail fast before any task runs."""
        content = Path(path).read_bytes()
        parse(content)
        broadcast = SparkSession.active().sparkContext.broadcast(content)
        return cls(parse, sha256(content).digest(), broadcast)

    def get(self) -> Parsed:
        """Return the parsed vocabulary. It is reused across tasks, along with its own caches."""
        return _parse_vocabulary(self)


@lru_cache(maxsize=1)
def _parse_vocabulary(vocabulary: BroadcastVocabulary[Parsed]) -> Parsed:
    return vocabulary.parse(vocabulary.content.value)

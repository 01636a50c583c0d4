"""Object caching and memory management for Python workers that are reused across tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

T = TypeVar("T")


class WorkerLocal(Generic[T]):
    """An object built lazily from a broadcast file, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], T], content: bytes
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"content": content})

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]


def release_memory() -> None:
    """Return freed memory to the operating system.

    The Arrow and libc allocators each retain their peak allocation. Without this, a worker uses the sum of both
    peaks, even while it is idle during the stages in which the JVM needs the most memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)

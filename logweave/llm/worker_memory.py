"""Memory that Python workers give back between pieces of work."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps Python workers for later tasks. The C library keeps what arrays and texts have
    taken, so that an idle worker would hold about as much as a busy one.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)

"""Memory of Python workers, which Spark keeps from task to task."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back_memory() -> None:
    """Returns freed memory to the system.

    Arrow and the C library keep it for later use, so a worker would hold the peak of
    its largest task for good, beside the stages that run after it.
    """
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)

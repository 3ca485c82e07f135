"""Memory of Python worker processes, which outlive their tasks."""

from __future__ import annotations

import ctypes
import gc


def return_freed_memory() -> None:
    """Hand memory that a task has freed back to the system, where the C library can do so.

    Otherwise a worker keeps it, beside what later tasks and Spark itself need.
    """
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)

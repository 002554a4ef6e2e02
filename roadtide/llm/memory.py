"""Release memory in reused Python workers, so one task's peak does not carry over to later ones."""

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import wraps

import pyarrow as pa


def release_unused_memory() -> None:
    """Return freed memory to the OS, since the Arrow and libc allocators would retain it."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to release unused memory after the task's last batch."""

    @wraps(func)
    def wrapper(batches):
        yield from func(batches)
        gc.collect(1)
        release_unused_memory()

    return wrapper

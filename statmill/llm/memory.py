"""Limit memory use in Python workers, which persist across tasks alongside the executor JVM."""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator], Iterator]


def on_one_heap(task: Task) -> Task:
    """Wrap a batch function to use Arrow's system memory pool and release unused memory on exit.

    Arrow's default allocator retains freed pages that NumPy cannot reuse, and vice versa. Without a
    shared allocator, a task that alternates between them would need the sum of their peak memory.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        previous_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from task(batches)
        finally:
            pa.set_memory_pool(previous_pool)
            previous_pool.release_unused()
            system_pool.release_unused()

    return wrapper

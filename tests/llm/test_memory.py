import pyarrow as pa
import pytest

from statmill.llm.memory import on_one_heap


@on_one_heap
def _double_batches(batches):
    for batch in batches:
        yield 2 * batch, pa.default_memory_pool().backend_name


def test_task_uses_system_memory_pool_and_restores_previous_pool():
    original_backend = pa.default_memory_pool().backend_name
    assert list(_double_batches(iter([1, 2]))) == [(2, "system"), (4, "system")]
    assert pa.default_memory_pool().backend_name == original_backend


def test_failing_task_restores_previous_pool():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(TypeError):
        list(_double_batches(iter([None])))
    assert pa.default_memory_pool().backend_name == original_backend

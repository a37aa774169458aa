import pyarrow as pa
import pytest

from rillworks.llm import tasks


@pytest.mark.parametrize("n_batches", [0, 1, 3, 4, 50])
def test_spool_batches_bounds_memory_and_preserves_order(monkeypatch, n_batches):
    monkeypatch.setattr(tasks, "HELD_BYTES", 250_000)

    def make_batch(index):
        return pa.record_batch({"number": [index, None], "text": ["x" * 100_000, ""]})

    baseline_bytes = pa.total_allocated_bytes()
    batch_iter = map(make_batch, range(n_batches))
    n_seen = 0
    for batch in tasks.spool_batches(batch_iter):
        assert next(batch_iter, None) is None and batch == make_batch(n_seen)
        assert pa.total_allocated_bytes() - baseline_bytes < 1_000_000
        n_seen += 1
    assert n_seen == n_batches

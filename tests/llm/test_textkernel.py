"""Memory that a task needs for a batch of texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from rowaudit.llm import passage_dedup, similar_sets, toxicity


@pytest.mark.parametrize(
    "step",
    [passage_dedup._passages("\n", 20, None), similar_sets._describe, toxicity._segments(np.arange(9, dtype=np.uint64))],
    ids=["passages", "shingle sets", "toxicity training"],
)
def test_large_batches_are_read_in_small_slices(step):
    words = np.random.default_rng(3).integers(0, 10**6, (2000, 300))  # invented texts, 4 MB in all
    texts = [" ".join(map(str, row)) for row in words]
    ids = pa.array(range(len(texts)), pa.int64())
    removed = pa.nulls(len(texts), pa.list_(pa.struct([("begin", pa.int64())])))
    columns = {"id": ids, "row_id": ids, "text": pa.array(texts), "removed": removed, "label": ids}
    batch = pa.RecordBatch.from_pydict(columns)
    tracemalloc.start()
    try:
        for _ in step(iter([batch])):
            pass
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 24 << 20, f"{most >> 20} MB"

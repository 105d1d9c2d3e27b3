"""Languages are found a part of a batch at a time, whatever the batch's size."""

from __future__ import annotations

import pyarrow as pa

from fundlake.llm.language import _parts
from fundlake.llm.words import CHUNK_BYTES


def test_large_batches_are_cut_into_parts_with_little_text():
    texts = ["word " * 50_000, None, ""] * 30
    batch = pa.record_batch([pa.array(range(90)), pa.array(texts)], names=["doc_id", "text"])
    parts = list(_parts([batch, batch.slice(0, 0)], 1))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert all(sum(len(t or "") for t in part.column(1).to_pylist()) <= CHUNK_BYTES for part in parts)

"""Texts as sequences of numbered words: what stands between ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

SLICE_BYTES = 2 << 20


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Each text compressed, so that it takes less room where rows are shuffled. There must be no nulls."""
    return pa.array([pa.compress(t.as_buffer(), "zstd", asbytes=True) for t in texts], pa.binary())


def unpacked(data: pa.Array, sizes: pa.Array) -> pa.Array:
    """The texts of ``packed`` data, given their sizes in bytes."""
    return pa.array([pa.decompress(d.as_buffer(), n, "zstd", asbytes=True) for d, n in zip(data, sizes.to_pylist())],
                    pa.binary()).cast(pa.string())


def slices(rows: pa.RecordBatch | pa.Array, texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple]:
    """Consecutive rows whose texts have about ``size`` bytes together, or one longer text, with these texts.

    Instead of the texts, their sizes may be given."""
    lengths = texts if pa.types.is_integer(texts.type) else pc.binary_length(texts)
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield rows.slice(start, end - start), texts.slice(start, end - start)
        start = end


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words (strings), the number of every word in reading order, and where each text begins
    among them, with the total at the end. A null has no words."""
    cut = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = cut.flatten().dictionary_encode()
    known = np.array(flat.dictionary.to_pylist(), object)
    at = flat.indices.to_numpy()
    real = (known != "")[at] if len(known) else np.zeros(0, bool)
    begins = np.append(0, np.cumsum(real))[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
    return known, at[real], begins

"""SimHash fingerprints of texts and a search for all fingerprints within a Hamming radius.

A text's terms are its pairs of neighbouring words. Each term's hash votes on every bit, with a
weight that grows with the square root of its count, and the sign of the sum is the fingerprint's bit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BITS = 128
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)

#: The votes of a hash's byte on its eight bits, for each value of the byte.
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def mixed(h: np.ndarray, k: int) -> np.ndarray:
    """A finaliser that spreads every input bit over the 64 bits of the result."""
    h = (h ^ (h >> np.uint64(32))) * MIX[k]
    h = (h ^ (h >> np.uint64(29))) * MIX[k - 1]
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, and where each text's begin (and the last one's end)."""
    import xxhash

    cut = pc.split_pattern(pc.fill_null(texts, ""), " ")
    flat = cut.flatten().dictionary_encode()
    digest = xxhash.xxh3_64_intdigest
    known = np.array([digest(w) for w in flat.dictionary.to_pylist()], np.uint64)
    return known[flat.indices.to_numpy()], cut.offsets.to_numpy().astype(np.int64)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BITS / 8`` bytes per text; a text without words has only zero bits."""
    words, ends = word_hashes(texts)
    terms = mixed(np.append(np.uint64(1), words[:-1]) * MIX[2] + words, 0) if len(words) else words
    out, places = np.zeros((len(texts), BITS // 8), np.uint8), np.arange(BITS // 8) * 256
    for k, (i, j) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        if j - i == 1 and texts[k].as_py() in (None, ""):
            continue
        own = terms[i:j].copy()
        own[0] = mixed(words[i:i + 1], 0)[0]
        own, count = np.unique(own, return_counts=True)
        weight = np.sqrt(count)
        votes = np.zeros(BITS // 8 * 256)
        for a in range(0, len(own), 65536):
            part = own[a:a + 65536]
            digits = np.stack([mixed(part, 1), mixed(part, 3)], 1).view(np.uint8) + places
            votes += np.bincount(digits.ravel(), np.repeat(weight[a:a + 65536], BITS // 8), len(votes))
        out[k] = np.packbits(votes.reshape(-1, 256) @ SIGNS > 0)
    return out


@F.arrow_udf(StringType())
def simhash_batch(texts: pa.Array) -> pa.Array:
    data = fingerprints(texts).tobytes().hex()
    width = BITS // 4
    return pa.array([data[k:k + width] for k in range(0, len(data), width)], pa.string())


def simhash(text: Column | str) -> Column:
    """The fingerprint of a text column as ``BITS / 4`` hexadecimal digits.

    Whole texts count. A null or empty text has the fingerprint of zeros; equal texts have equal ones.
    """
    return simhash_batch(text)


def numbers(fingerprint: Column) -> list[Column]:
    """A fingerprint as 64-bit numbers."""
    return [F.conv(F.substring(fingerprint, 16 * k + 1, 16), 16, -10).cast("long") for k in range(BITS // 64)]


def differing_bits(a: list[Column], b: list[Column]) -> Column:
    return reduce(add, (F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b)))


def hamming(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return differing_bits(numbers(a), numbers(b))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, 0 for opposite ones."""
    return 1 - hamming(a, b) / F.lit(float(BITS))


def find_within(queries: DataFrame, index: DataFrame, radius: int = 6, blocks: int = 8) -> DataFrame:
    """All pairs of a query and an indexed fingerprint that differ in at most ``radius`` bits.

    Both inputs have one string column ``fingerprint``; nulls and repeated rows count once. Returns
    ``query``, ``fingerprint`` and ``distance``. The digits are cut into ``blocks`` blocks. Fingerprints
    within the radius agree in at least ``blocks - radius`` of them, so one table is kept for each choice
    of that many blocks, keyed by their digits. A pair that meets in several tables is returned by the first only.
    """
    if not 0 <= radius < blocks or blocks not in (4, 8, 16, 32):
        raise ValueError("blocks must be 4, 8, 16 or 32, and radius smaller")
    width = BITS // 4 // blocks
    tables = list(combinations(range(blocks), blocks - radius))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        block = [F.substring("fingerprint", width * k + 1, width) for k in range(blocks)]
        # A key is a number; the rare keys that clash by chance are told apart by the blocks that agree.
        keys = F.array(*(F.xxhash64(F.lit(t), *(block[k] for k in choice)) for t, choice in enumerate(tables)))
        return (df.select("fingerprint").dropna().distinct()
                .select(*(x.alias(f"{name}{k}") for k, x in enumerate(numbers(F.col("fingerprint")))), F.posexplode(keys).alias("table", "key")))

    a, b = ([F.col(f"{name}{k}") for k in range(BITS // 64)] for name in "ab")
    distance = differing_bits(a, b)

    def agree(k: int) -> Column:
        place, bits = 4 * width * k, 4 * width
        apart = a[place // 64].bitwiseXOR(b[place // 64])
        return F.shiftright(apart, 64 - bits - place % 64).bitwiseAND((1 << bits) - 1) == 0

    # The first table in which two fingerprints meet is that of the first blocks in which they agree.
    agreeing = F.filter(F.array(*(F.when(agree(k), k) for k in range(blocks))), lambda k: k.isNotNull())
    choice = F.array(*(F.array(*map(F.lit, c)) for c in tables))[F.col("table")]
    # Neither side has a bound on its size, so none is broadcast.
    found = keyed(queries, "a").hint("merge").join(keyed(index, "b").drop("table"), "key").where(distance <= radius)
    text = [F.concat(*(F.lower(F.lpad(F.hex(x), 16, "0")) for x in side)) for side in (a, b)]
    return (found.where(F.slice(agreeing, 1, blocks - radius) == choice)
            .select(text[0].alias("query"), text[1].alias("fingerprint"), distance.alias("distance")))

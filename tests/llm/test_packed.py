"""The number of blocks that tasks send each other."""

import numpy as np
from pyspark.sql import functions as F

from parity.llm import packed, suffixes, text


def test_ranges_follow_the_text_and_not_the_partitions(spark):
    docs = spark.range(64).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert packed.range_bits(docs.repartition(3)) == packed.range_bits(docs.repartition(40)) == 6
    assert packed.range_bits(docs.limit(0)) == packed.range_bits(docs.limit(1)) == 4


def test_scatter_sends_only_ranges_that_have_records():
    keys = np.array([3 << 60, 1 << 60, (3 << 60) + 5], np.uint64)
    got = packed.scatter(keys, keys, 4)
    assert got.column("bucket").to_pylist() == [1, 3]
    assert np.frombuffer(packed.unpack(got.column("records")[1].as_py()), np.uint64).tolist() == [3 << 60, (3 << 60) + 5]
    assert packed.scatter(keys[:0], keys[:0], 4).num_rows == 0
    assert packed.unpack(packed.pack(b"")) == b""


def test_segment_keys_fill_all_ranges_alike():
    data = np.random.default_rng(3).integers(97, 123, 1 << 18).astype(np.uint8)
    piece = text.Piece(None, data, np.array([0, len(data)]))
    keys = suffixes._Matcher(50).segments(piece)[0]
    counts = np.bincount((keys >> np.uint64(60)).astype(int), minlength=16)
    assert counts.max() < 1.3 * counts.mean()

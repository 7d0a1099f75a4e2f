"""Offset ranges against a walk over every offset."""

import random

from marketflow.operators import offsets


def test_ranges_equal_a_walk_over_all_offsets(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK_OFFSETS", 10)
    made = random.Random(3)
    rows = [(p, o) for p in range(3) for o in range(5 * p, 90) for _ in range(made.choice([0, 1, 1, 2, 2, 3]))]
    rows += [(3, 4_000_000_000), (3, 1), (4, 9)]
    found = {tuple(r) for r in offsets.offset_ranges(spark.createDataFrame(rows, "partition int, offset long")).collect()}
    expected = {(3, "missing", 2, 3_999_999_999, 3_999_999_998)}
    for p in range(3):
        mine = [o for q, o in rows if q == p]
        kinds = {o: {0: "missing", 1: None}.get(mine.count(o), "repeated") for o in range(min(mine), max(mine) + 1)}
        start = None
        for o in range(min(mine), max(mine) + 2):
            kind = kinds.get(o)
            if start and kind != start[0]:
                expected.add((p, start[0], start[1], o - 1, o - start[1]))
                start = None
            if kind and not start:
                start = (kind, o)
    assert found == expected
    assert offsets.offset_ranges(spark.createDataFrame([], "partition int, offset long")).count() == 0

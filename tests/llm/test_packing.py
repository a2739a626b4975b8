"""Packing equals plain best-fit decreasing, also for mostly short documents."""

import random
from bisect import bisect_left, insort
from collections import Counter

import pytest

from lectern.llm import packing


def best_fit(lengths: list[int], capacity: int) -> int:
    gaps, opened = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect_left(gaps, n)
        if at == len(gaps):
            opened += 1
            free = capacity
        else:
            free = gaps.pop(at)
        insort(gaps, free - n)
    return opened


DRAW = random.Random(6)


@pytest.mark.parametrize("lengths", [
    [20] * 5000, [DRAW.randint(5, 60) for _ in range(5000)], [1] * 3000 + [2048] * 3 + [2047] * 5,
    [DRAW.randint(5, 60) if DRAW.random() < 0.9 else DRAW.randint(300, 900) for _ in range(5000)]])
def test_short_documents_fill_sequences(spark, lengths):
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length int")
    placed = packing.assign(items, 2048).collect()
    assert sorted((p.item, p.length) for p in placed) == list(enumerate(lengths))
    held = Counter()
    for p in placed:
        held[p.sequence] += p.length
    assert max(held.values()) <= 2048 and len(held) == best_fit(lengths, 2048)

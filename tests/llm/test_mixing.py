"""The mixture follows its definition, worked out plainly: weights, budgets, and which documents fill them."""

import random
from collections import Counter, defaultdict
from math import isclose, log

import pytest

from lectern.llm import mixing

DRAW = random.Random(12)


def weights(totals: dict, exponent: float) -> tuple[dict, dict]:
    """Weight and epochs of every source for an exponent; the least repeated source is used once."""
    grand = sum(totals.values())
    powers = {s: (n / grand) ** exponent for s, n in totals.items()}
    mixed = {s: p / sum(powers.values()) for s, p in powers.items()}
    ratio = {s: mixed[s] * grand / n for s, n in totals.items()}
    return mixed, {s: r / min(ratio.values()) for s, r in ratio.items()}


def wanted_exponent(totals: dict, evenness: float, most_epochs: float) -> float:
    """The highest exponent, in steps, that is even enough; a higher one where that repeats too much."""
    for step in range(20_000, -1, -1):
        mixed, epochs = weights(totals, step / 20_000)
        even = -sum(w * log(w) for w in mixed.values()) / log(len(totals))
        if even >= evenness:
            return step / 20_000
        if max(epochs.values()) > most_epochs:
            return (step + 1) / 20_000
    return 0.0


@pytest.mark.parametrize("sizes, evenness, most_epochs", [
    ({"a": 300, "b": 200, None: 120}, 0.95, 9.0),  # evenness decides
    ({"a": 400, "b": 40, "c": 5}, 0.95, 2.0),  # repetition decides
    ({"a": 60, "b": 60}, 0.95, 2.0)])  # even as it is
def test_mixture_follows_its_definition(spark, sizes, evenness, most_epochs):
    rows = [(i, " ".join(["w"] * DRAW.randint(0, 30)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tokens = {i: max(len(t.split()), 1) for i, t, _ in rows}
    totals = Counter()
    for i, _, s in rows:
        totals[s] += tokens[i]
    mixed, epochs = weights(totals, wanted_exponent(totals, evenness, most_epochs))
    got = defaultdict(list)
    for r in mixing.mix(docs, evenness=evenness, most_epochs=most_epochs, block_tokens=500).collect():
        assert r.mix.tokens == tokens[r.doc_id]
        assert isclose(r.mix.weight, mixed[r.source], rel_tol=1e-3)
        got[r.source].append((r.mix.place, r.mix.epoch, r.mix.block, r.doc_id))
    for source, used in got.items():
        used.sort()
        budget, begin = totals[source] * epochs[source], 0
        for place, _, _, doc in used:  # gapless from the start
            assert isclose(place * budget, begin, rel_tol=2e-3, abs_tol=0.5)
            begin += tokens[doc]
        assert budget * 0.998 - 1 <= begin <= budget * 1.002 + 31  # the last document may reach over the budget
        own = Counter(i for i, _, s in rows if s == source)
        last = max(epoch for _, epoch, _, _ in used)
        for epoch in range(last + 1):
            held = [(block, doc) for _, e, block, doc in used if e == epoch]
            seen = Counter(doc for _, doc in held)
            assert seen == own if epoch < last or last == 0 else seen <= own
            runs = [b for i, (b, _) in enumerate(held) if not i or held[i - 1][0] != b]
            assert len(runs) == len(set(runs))  # every block is read as a whole

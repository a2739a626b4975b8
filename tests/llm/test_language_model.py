"""The language model equals Katz's formulas on whole words, written out for a small corpus."""

import random
from collections import Counter
from math import ceil, isclose, log10

import pytest
from pyspark.sql import functions as F

from lectern.llm import katz


@pytest.mark.parametrize("share_tokens, numbered", [(katz.SHARE_TOKENS, katz.NUMBERED), (500, 40), (500, 0)])
def test_scores_equal_the_formulas(spark, monkeypatch, share_tokens, numbered):
    # With small shares, frequent middle words have several; with few numbers, most words travel as hashes.
    monkeypatch.setattr(katz, "SHARE_TOKENS", share_tokens)
    monkeypatch.setattr(katz, "NUMBERED", numbered)
    draw = random.Random(8)
    # More distinct words than any fixed list of frequent ones would hold.
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [[vocabulary[min(int(draw.paretovariate(0.4)), 3000) - 1] for _ in range(draw.randint(0, 60))] for _ in range(300)]
    texts += [[w] for w in vocabulary] + [["w1", "new", "w2"], ["w1", "w2", "new", "new"]]
    taught = [i % 10 != 0 and i < 3300 for i in range(len(texts))]
    counts = {k: Counter() for k in (1, 2, 3)}
    for words, learn in zip(texts, taught):
        row = ["</s>", "</s>", *words, "</s>"]
        for k in counts if learn else ():
            counts[k].update(tuple(row[i - k + 1:i + 1]) for i in range(2, len(row)))
    n = sum(counts[1].values())
    unknown = min(0.5, sum(c == 1 for c in counts[1].values()) / (n + 1))
    factors = {k: katz.discounts(Counter(counts[k].values())) for k in (2, 3)}
    following = {}
    for k in (2, 3):
        for gram, c in counts[k].items():
            following.setdefault(gram[:-1], {})[gram[-1]] = c

    def p(gram):
        if len(gram) == 1:
            return counts[1][gram] / n * (1 - unknown) if gram in counts[1] else unknown
        after = following.get(gram[:-1])
        if not after:
            return p(gram[1:])
        total, factor = sum(after.values()), factors[len(gram)]
        kept = {w: c * (factor[c] if c <= katz.RELIABLE else 1) for w, c in after.items()}
        scale = min(1, (total - 0.5) / sum(kept.values())) / total
        if gram[-1] in kept:
            return kept[gram[-1]] * scale
        return (1 - sum(kept.values()) * scale) / (1 - sum(p((*gram[1:-1], w)) for w in after)) * p(gram[1:])

    for context in [("w40",), ("w1", "w40"), ("w40", "never")]:
        assert isclose(sum(p((*context, w)) for w in [*(w for (w,) in counts[1]), "never"]), 1, abs_tol=1e-9)
    docs = spark.createDataFrame([(i, " ".join(t), learn) for i, (t, learn) in enumerate(zip(texts, taught))],
                                 "doc_id long, text string, taught boolean")
    got = {r.doc_id: r for r in katz.score(docs, F.col("taught")).collect()}
    assert len(got) == len(texts) and got[0].train_tokens == n
    for i in [*range(0, 40), 310, len(texts) - 2, len(texts) - 1]:
        row = ["</s>", "</s>", *texts[i], "</s>"]
        assert isclose(got[i].score, sum(log10(p(tuple(row[j - 2:j + 1]))) for j in range(2, len(row))), rel_tol=1e-9)
        assert got[i].n_known == sum((w,) in counts[1] for w in row[2:])


def test_tokens_travel_in_few_bytes(spark):
    draw = random.Random(3)
    docs = spark.createDataFrame([(i, i, True, " ".join(f"w{int(draw.paretovariate(0.8))}" for _ in range(500))) for i in range(200)],
                                 "row long, key long, taught boolean, text string").coalesce(1)
    single = katz.word_counts(docs.select("taught", "text"))
    dealt = katz.deal(docs, katz.number_words(single, 200 * 501), 4)
    got = dealt.agg(F.sum("n").alias("n"), F.sum(F.octet_length("numbers") + F.octet_length("others")).alias("bytes")).first()
    assert got.n == 200 * 501 and got.bytes < 8 * got.n


def test_shares_return_few_rows(spark, monkeypatch):
    # Every share has words of nearly every text; what it returns must not be a row for each of them.
    monkeypatch.setattr(katz, "SHARE_TOKENS", 2000)
    made = []
    cogroup = type(spark.range(1).groupBy("id").cogroup(spark.range(1).groupBy("id")))
    plain = cogroup.applyInArrow
    monkeypatch.setattr(cogroup, "applyInArrow", lambda self, *rest: made.append(plain(self, *rest)) or made[-1])
    draw = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(f"w{draw.randrange(500)}" for _ in range(100))) for i in range(400)],
                                 "doc_id long, text string").coalesce(1)
    assert katz.score(docs, F.lit(True)).count() == 400
    shares = ceil(400 * 101 / 2000)
    assert made[0].count() <= shares * (shares + 1) < 2 * 400

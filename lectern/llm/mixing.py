"""Mix sources to target weights.

A source's weight is its share of all tokens to the power of a temperature
exponent: 1 keeps the shares, 0 makes all sources equal.  The exponent is found
by bisection, as high as the wished evenness allows and never so low that a
source would be repeated too often.  The weights are then realised in epochs:
each pass over a source takes its blocks of documents in a new order until the
source's budget of tokens is spent.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import bounded_broadcast, materialize

# Evenness wished: entropy of the weights as a part of that of equal weights.
EVENNESS = 0.95
# No document is used more often than this.
MOST_EPOCHS = 2.0
# Tokens in a block, the unit that is shuffled as a whole.
BLOCK_TOKENS = 1_000_000
# Halvings of the exponent's range; each pass over the sources makes four.
HALVINGS = 32
SEED = 17


def n_words(text: Column) -> Column:
    """White-space separated words, the default measure of a document's tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def measures(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Per exponent: evenness of the weights, and epochs of the most repeated source.

    The source that loses most weight is used exactly once, so the others are
    repeated by the ratio of weight to share, relative to that source.
    """
    aggregates = []
    for i, a in enumerate(exponents):
        weight, ratio = F.pow("share", F.lit(a)), F.pow("share", F.lit(a - 1.0))
        aggregates += [F.sum(weight).alias(f"z{i}"), F.sum(weight * F.log("share") * a).alias(f"e{i}"),
                       (F.max(ratio) / F.min(ratio)).alias(f"r{i}")]
    row = sources.agg(F.log(F.count("*")).alias("most"), *aggregates).first()
    if row.most is None:  # no documents: any exponent will do
        return [(1.0, 1.0)] * len(exponents)
    return [((log(row[f"z{i}"]) - row[f"e{i}"] / row[f"z{i}"]) / row.most if row.most else 1.0, row[f"r{i}"])
            for i in range(len(exponents))]


def find_exponent(sources: DataFrame, evenness: float = EVENNESS, most_epochs: float = MOST_EPOCHS) -> float:
    """The highest exponent that is even enough, or the lowest that keeps repetition within its limit.

    Evenness and repetition both fall as the exponent rises, so a range is
    halved towards the wanted one; 16 exponents tell four halvings at once.
    """
    low, high = 0.0, 1.0  # low: even enough or too repetitive; high: neither

    def too_low(m: tuple[float, float]) -> bool:
        return m[1] > most_epochs * (1 + 1e-9) or m[0] >= evenness

    ends = measures(sources, [low, high])
    if too_low(ends[1]):
        return high
    if not too_low(ends[0]):
        return low
    for _ in range(HALVINGS // 4):
        points = [low + (high - low) * k / 16 for k in range(1, 16)]
        passed = sum(too_low(m) for m in measures(sources, points))
        edges = [low, *points, high]
        low, high = edges[passed], edges[passed + 1]
    return high


def mix(docs: DataFrame, tokens: Column | None = None, evenness: float = EVENNESS, most_epochs: float = MOST_EPOCHS,
        block_tokens: int = BLOCK_TOKENS, text: str = "text", source: str = "source") -> DataFrame:
    """Documents in the order and as often as the mixture uses them.

    Adds the struct column ``mix``: epoch (from 0), block, weight of the source, and
    place, the part of the whole mixture that lies before the document; read by
    place, every stretch holds the sources by weight.  Every document is used
    at least once and at most ``most_epochs`` times, rounded up.  A null source
    is a source of its own; a text without tokens counts as one token; repeated
    rows are documents of their own.
    """
    tokens = n_words(F.col(text)) if tokens is None else tokens
    measured = docs.withColumn("mix", F.struct(
        F.greatest(tokens, F.lit(1)).alias("tokens"), F.xxhash64(F.lit(SEED), *_identity(docs, text)).alias("draw")))
    totals = materialize(measured.groupBy(F.col(source).alias("s")).agg(F.sum("mix.tokens").alias("total")))
    grand = totals.agg(F.sum("total")).first()[0] or 1
    sources = totals.withColumn("share", F.col("total") / F.lit(grand))
    exponent = find_exponent(sources, evenness, most_epochs)
    scale = sources.agg(F.min(F.pow("share", F.lit(exponent - 1.0))), F.sum(F.pow("share", F.lit(exponent)))).first()
    least, norm = (x or 1.0 for x in scale)
    sources = sources.select(
        "s", "total", (F.pow("share", F.lit(exponent)) / norm).alias("weight"),
        (F.pow("share", F.lit(exponent - 1.0)) / least).alias("epochs"),
        F.ceil(F.col("total") / block_tokens).alias("blocks"))

    keyed = measured.join(bounded_broadcast(sources.select("s", "blocks")), F.col(source).eqNullSafe(F.col("s")))
    keyed = keyed.withColumn("mix", F.struct("mix.*", F.pmod("mix.draw", "blocks").alias("block"))).drop("s", "blocks")
    # Block totals order whole blocks; only documents of the last block are told apart.
    blocks = keyed.groupBy(F.col(source).alias("s"), F.col("mix.block").alias("b")).agg(F.sum("mix.tokens").alias("held"))
    passes = blocks.join(sources, blocks.s.eqNullSafe(sources.s)).select(
        blocks.s, "b", "held", "total", "weight", "epochs",
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("epochs") - 1e-9), F.lit(1)).cast("int") - 1)).alias("epoch"))
    order = Window.partitionBy("s", "epoch").orderBy(F.xxhash64(F.lit(SEED), "b", "epoch"), "b")
    before = F.coalesce(F.sum("held").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    budget = F.col("total") * F.col("epochs")
    passes = materialize(passes.withColumn("begin", before + F.col("epoch") * F.col("total")).withColumn("budget", budget).where(
        (F.col("begin") < F.col("budget") - 0.5) | (F.col("epoch") == 0)))
    used = keyed.join(bounded_broadcast(passes), F.col(source).eqNullSafe(F.col("s")) & (F.col("mix.block") == F.col("b")))
    inside = Window.partitionBy("s", "epoch", "b").orderBy(F.xxhash64("mix.draw", "epoch"), *_ties(docs))
    begin = F.col("begin") + F.coalesce(F.sum("mix.tokens").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return used.withColumn("begin", begin).where((F.col("begin") < F.col("budget") - 0.5) | (F.col("epoch") == 0)).select(
        *(c for c in docs.columns if c != "mix"),
        F.struct("epoch", "mix.block", "weight", (F.col("begin") / F.col("budget")).alias("place"), "mix.tokens").alias("mix"))


def _identity(docs: DataFrame, text: str) -> list[Column]:
    return [F.col(c) for c in docs.columns if c == "doc_id"] + [F.col(text)]


def _ties(docs: DataFrame) -> list[Column]:
    return [F.col(c) for c in docs.columns if c == "doc_id"]


def mixture_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixture as a reading list, without the texts; see :func:`mix`."""
    listed = materialize(docs.select(key, source, n_words(F.col(text)).alias("words"), F.xxhash64(key, text).alias("text hash")))
    return mix(listed, tokens=F.col("words"), text="text hash", source=source).select(key, source, "mix.*")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mixture with their own columns; one used twice is there twice.

    Missing texts, missing sources and repeated rows are handled as in :func:`mix`.
    """
    # Each row travels whole in one column, so its columns may have any names.
    rows = docs.select(F.struct("*").alias("document"), *(c for c in ("doc_id", "source") if c in docs.columns),
                       n_words(F.col("text")).alias("words"), F.xxhash64("text").alias("text hash"))
    return mix(rows, tokens=F.col("words"), text="text hash").select("document.*")

"""Reproducible quota sampling of contributions for every recipient at once.

Draw order.  Every draw orders candidates by a 64-bit hash of the seed, the
recipient and the reference (then the reference).  The result depends only
on the seed and the data, never on partitioning, and across seeds every
candidate of a pool is equally likely.

Top-k.  Per-recipient draws keep ``row_number() <= k`` with a literal ``k``;
Spark then runs a partial top-k on the map side before the shuffle, so a
postal code holding a large share of all contributions sends at most ``k``
rows per task, not its whole pool.

Shared pools.  Fallback picks must not be shared between representatives.
Instead of a sequential loop, each fallback pool is numbered once per theme
and every representative receives a contiguous range of slot numbers, in
last-name order.  Numbering runs inside hash buckets with precomputed bucket
offsets, so no window ever holds a whole theme, and only the buckets that
the total demand reaches are sorted.

Each tier is checkpointed before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions import codes, text
from lectern.operators import contributions as contrib_ops
from lectern.operators import geography, ledger as ledger_ops, participation
from lectern.session import bounded_broadcast, keep, materialize

DEFAULT_SEED = 42
QUOTA = ledger_ops.QUOTA
# Leading hash bits used to number shared pools in parallel.
POOL_BUCKET_BITS = 10

REPRESENTATIVE_TIERS = ("local", "abroad", "national")
AREA_TIERS = ("area", "parent")


def draw_order(seed: int | str, *cols: str | Column) -> Column:
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def top_k(candidates: DataFrame, group: list[str], order: list[Column], k: int,
          limit_col: str | None = None) -> DataFrame:
    """Rows ranked ``<= k`` within each group (and ``<= limit_col`` if given)."""
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn("_rn", F.row_number().over(window)).filter(F.col("_rn") <= F.lit(k))
    if limit_col:
        ranked = ranked.filter(F.col("_rn") <= F.col(limit_col))
    return ranked.drop("_rn")


def seeded_draw(eligible_refs: DataFrame, k: int = QUOTA, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Up to ``k`` references per (postal code, theme), without replacement."""
    pool = eligible_refs.filter(F.col("author_zip_code").isNotNull())
    drawn = top_k(pool, ["author_zip_code", "theme"], [draw_order(seed, "reference"), F.col("reference")], k)
    return drawn.select("author_zip_code", "theme", "reference")


def missing_picks(candidates: DataFrame, held: DataFrame, group: list[str], order: list[Column],
                  quota: int, need: str) -> DataFrame:
    """The first ``need`` candidates of each group that its recipient does not hold.

    What a recipient holds of a theme and what it lacks make up the quota, so
    the first ``quota`` candidates always suffice: they are cut out before
    anything is compared with the ledger, and only they are shuffled.
    """
    first = top_k(candidates, group, order, quota)
    recipient = [c for c in group if c != "theme"]
    return top_k(first.join(held, [*recipient, "reference"], "left_anti"), group, order, quota, need)


def numbered_pool(pool: DataFrame, group: list[str], seed: int | str,
                  bucket_bits: int = POOL_BUCKET_BITS) -> tuple[DataFrame, DataFrame]:
    """Number every group's references in hash order: (group, slot, reference) and (group, size).

    References are numbered inside hash buckets, so no window holds a whole group.
    """
    h = draw_order(seed, *[c for c in group if c != "theme"], "reference")
    keyed = pool.select(*group, "reference", h.alias("_h"),
                        F.shiftrightunsigned(h, 64 - bucket_bits).alias("_bucket"))
    counts = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy("_h", "reference"))
    slots = keyed.withColumn("_rank", rank).join(starts, [*group, "_bucket"]).select(
        *group, "reference", (F.col("_start") + F.col("_rank") - 1).alias("slot"))
    return slots, counts.groupBy(*group).agg(F.sum("_n").alias("size"))


def deal(pool: DataFrame, demand: DataFrame, seed: int | str = DEFAULT_SEED,
         bucket_bits: int = POOL_BUCKET_BITS) -> DataFrame:
    """Share a pool between recipients without giving one item twice.

    ``pool`` has (theme, reference); ``demand`` has (nom, prenom, theme, need).
    Recipients are served in (nom, prenom) byte order; each receives
    min(need, what is left).  The result is checkpointed.
    """
    h = draw_order(seed, "reference")
    keyed = keep(pool.select("theme", "reference", h.alias("_h"),
                             F.shiftrightunsigned(h, 64 - bucket_bits).alias("_bucket")))
    totals = demand.groupBy("theme").agg(F.sum("need").alias("_demand"))
    running = Window.partitionBy("theme").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (keyed.groupBy("theme", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_start", F.sum("_n").over(running) - F.col("_n")))
    # At most one row per theme and bucket: its size is bounded by construction.
    needed = F.broadcast(offsets.join(totals, "theme")
                         .filter(F.col("_start") < F.col("_demand")).select("theme", "_bucket", "_start"))
    in_bucket = Window.partitionBy("theme", "_bucket").orderBy("_h", "reference")
    slots = (keyed.join(needed, ["theme", "_bucket"])
             .select("theme", "reference",
                     (F.col("_start") + F.row_number().over(in_bucket)).alias("_slot")))
    served = Window.partitionBy("theme").orderBy("nom", "prenom").rowsBetween(Window.unboundedPreceding, 0)
    ranges = demand.withColumn("_end", F.sum("need").over(served))
    wanted = ranges.select("nom", "prenom", "theme",
                           F.explode(F.sequence(F.col("_end") - F.col("need") + 1, F.col("_end")))
                           .alias("_slot"))
    picks = materialize(wanted.join(slots, ["theme", "_slot"]).select("nom", "prenom", "theme", "reference"))
    keyed.unpersist()
    return picks


def _picked_counts(picks: DataFrame, keys: list[str]) -> DataFrame:
    return picks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_got"))


def _remaining(needs: DataFrame, picks: DataFrame, keys: list[str], need_col: str) -> DataFrame:
    return (needs.join(_picked_counts(picks, keys), keys, "left")
            .withColumn("need", (F.col(need_col) - F.coalesce("_got", F.lit(0))).cast("bigint"))
            .drop("_got").filter(F.col("need") > 0))


def eligible_pool(contributions: DataFrame) -> DataFrame:
    """Eligible references with theme and postal code, checkpointed for the draws."""
    return materialize(contrib_ops.eligible(contributions).select("reference", "theme", "author_zip_code"))


def representative_selection(contributions: DataFrame, bridge_rows: DataFrame,
                             representatives: DataFrame, ledger: DataFrame,
                             quota: int = QUOTA, seed: int | str = DEFAULT_SEED,
                             eligible_refs: DataFrame | None = None,
                             deficits: DataFrame | None = None) -> DataFrame:
    """New picks of every representative: local, then abroad, then national.

    ``eligible_refs`` may be passed when several draws share one eligibility pass,
    and ``deficits`` (nom, prenom, theme, deficit) to draw other numbers than the
    quota lacks.  ``quota`` is then what a recipient may hold and lack together.
    """
    links = keep(bridge_rows.select("nom", "prenom", "code_postal").distinct())
    if eligible_refs is None:
        eligible_refs = eligible_pool(contributions)
    if deficits is None:
        deficits = ledger_ops.quota_deficits(participation.representative_names(representatives),
                                             ledger_ops.holdings(ledger, contributions), quota)
    deficits = keep(deficits.filter(F.col("deficit") > 0).select("nom", "prenom", "theme", "deficit"))
    own = ledger.select("nom", "prenom", "reference").distinct()

    # Tier 1: the district's own postal codes; pools may overlap between districts.
    local_candidates = (eligible_refs
                        .join(bounded_broadcast(links), F.col("author_zip_code") == F.col("code_postal"))
                        .select("nom", "prenom", "theme", "reference")
                        .join(bounded_broadcast(deficits), ["nom", "prenom", "theme"]))
    local = missing_picks(local_candidates, own, ["nom", "prenom", "theme"],
                          [draw_order(seed, "nom", "prenom", "reference"), F.col("reference")], quota, "deficit")
    local = materialize(local.select("nom", "prenom", "theme", "reference", F.lit("local").alias("tier")))

    keys = ["nom", "prenom", "theme"]
    remaining = keep(_remaining(deficits, local, keys, "deficit").select(*keys, "need"))
    taken = ledger.select("reference").unionByName(local.select("reference")).distinct()
    free = eligible_refs.join(taken, "reference", "left_anti")

    # Tier 2: shared pool from outside mainland, for districts without local authors.
    qualifying = participation.without_local_authors(contributions, links, representatives)
    abroad_demand = remaining.join(qualifying.select("nom", "prenom"), ["nom", "prenom"], "left_semi")
    abroad_pool = free.filter(codes.outside_mainland(F.col("author_zip_code"))).select("theme", "reference")
    abroad = deal(abroad_pool, abroad_demand, seed).withColumn("tier", F.lit("abroad"))

    # Tier 3: shared national pool, NULL postal codes included.
    national_demand = _remaining(remaining, abroad, keys, "need").select(*keys, "need")
    national_pool = free.join(abroad.select("reference"), "reference", "left_anti").select("theme", "reference")
    national = deal(national_pool, national_demand, seed).withColumn("tier", F.lit("national"))

    for table in (links, deficits, remaining):
        table.unpersist()
    return local.unionByName(abroad).unionByName(national)


def _prefixes(code_col: str, lengths: list[int]) -> Column:
    code = F.col(code_col)
    return F.explode(F.array(*[F.when(F.length(code) >= n, F.substring(code, 1, n)) for n in lengths]))


def _lengths(df: DataFrame, col: str) -> list[int]:
    """Distinct key lengths: a handful of small integers."""
    return sorted(r[0] for r in df.select(F.length(col).alias("n")).distinct().collect()
                  if r[0] is not None)


def prefix_pool(eligible_refs: DataFrame, lengths: list[int]) -> DataFrame:
    """Eligible references once per prefix of their postal code of the given lengths."""
    return (eligible_refs.filter(F.col("author_zip_code").isNotNull())
            .select("theme", "reference", _prefixes("author_zip_code", lengths).alias("prefix"))
            .filter(F.col("prefix").isNotNull()))


def area_selection(spark: SparkSession, contributions: DataFrame, postal_communes: DataFrame,
                   ledger: DataFrame, quota: int = QUOTA, seed: int | str = DEFAULT_SEED,
                   eligible_refs: DataFrame | None = None, deficits: DataFrame | None = None) -> DataFrame:
    """New picks of every department and postal code: the area, then its department.

    ``eligible_refs`` and ``deficits`` are those of ``representative_selection``.
    """
    if eligible_refs is None:
        eligible_refs = eligible_pool(contributions)
    area_ledger = ledger.filter(F.col("prenom") == ledger_ops.AREA_FIRST_NAME)
    if deficits is None:
        areas = geography.area_keys(spark, postal_communes)
        deficits = ledger_ops.quota_deficits(ledger_ops.area_recipients(areas),
                                             ledger_ops.holdings(area_ledger, contributions), quota)
    deficits = keep(deficits.filter(F.col("deficit") > 0).select(F.col("nom").alias("area"), "theme", "deficit"))
    own = area_ledger.select(F.col("nom").alias("area"), "reference").distinct()

    # Tier 1: postal codes starting with the area key.
    pool = prefix_pool(eligible_refs, _lengths(deficits, "area")).withColumnRenamed("prefix", "area")
    candidates = pool.join(bounded_broadcast(deficits), ["area", "theme"])
    area_picks = missing_picks(candidates, own, ["area", "theme"],
                               [draw_order(seed, "area", "reference"), F.col("reference")], quota, "deficit")
    area_picks = materialize(area_picks.select("area", "theme", "reference", F.lit("area").alias("tier")))

    # Tier 2: the parent department's whole pool.  Each area takes a run of slots
    # that starts at a place of its own and wraps round at the end of the pool.
    remaining = keep(_remaining(deficits, area_picks, ["area", "theme"], "deficit")
                     .select("area", "theme", "need", codes.parent_area(F.col("area")).alias("parent")))
    parents = remaining.select("parent", "theme").distinct()
    parent_pool = (prefix_pool(eligible_refs, _lengths(parents, "parent")).withColumnRenamed("prefix", "parent")
                   .join(bounded_broadcast(parents), ["parent", "theme"]))
    slots, sizes = numbered_pool(parent_pool, ["parent", "theme"], seed)
    excluded = own.unionByName(area_picks.select("area", "reference"))
    start = F.pmod(draw_order(seed, "area", "theme"), F.col("size"))
    run = F.explode(F.sequence(F.lit(0).cast("bigint"), F.least(F.col("size"), F.lit(quota)) - 1))
    candidates = (remaining.join(sizes, ["parent", "theme"]).withColumn("_start", start).withColumn("_step", run)
                  .withColumn("slot", (F.col("_start") + F.col("_step")) % F.col("size"))
                  .join(slots, ["parent", "theme", "slot"]))
    parent_picks = missing_picks(candidates, excluded, ["area", "theme"],
                                 [draw_order(seed, "area", "reference"), F.col("reference")], quota, "need")
    parent_picks = materialize(parent_picks.select("area", "theme", "reference", F.lit("parent").alias("tier")))
    for table in (deficits, remaining):
        table.unpersist()
    return area_picks.unionByName(parent_picks)


def top_up(spark: SparkSession, contributions: DataFrame, representatives: DataFrame,
           district_communes: DataFrame, postal_communes: DataFrame, ledger: DataFrame,
           run_id: str, quota: int = QUOTA, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """The ledger after one selection run: every earlier row plus the new picks."""
    bridge_rows = geography.bridge(representatives, district_communes, postal_communes)
    pool = eligible_pool(contributions)
    reps = representative_selection(contributions, bridge_rows, representatives, ledger, quota, seed, pool)
    areas = area_selection(spark, contributions, postal_communes, ledger, quota, seed, pool)
    new = (reps.select("reference", "nom", "prenom")
           .unionByName(areas.select("reference", F.col("area").alias("nom"),
                                     F.lit(ledger_ops.AREA_FIRST_NAME).alias("prenom"))))
    return (ledger.select("reference", "nom", "prenom", "run_id")
            .unionByName(new.withColumn("run_id", F.lit(run_id))))


def replacements(spark: SparkSession, contributions: DataFrame, bridge_rows: DataFrame, postal_communes: DataFrame,
                 ledger: DataFrame, withdrawn: DataFrame, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """A new pick for every withdrawn reference that a recipient holds.

    Recipients draw as many references of a theme as they lose, by the usual
    tiers; one that the register no longer lists has no district of its own.
    ``replacement`` and ``tier`` are null when the pools are exhausted.
    """
    keys = ["nom", "prenom", "theme"]
    own = ledger.select("nom", "prenom", "reference").distinct().withColumn("theme", text.theme_of(F.col("reference")))
    lost = materialize(own.where(F.col("theme").isin(*text.THEMES)).join(bounded_broadcast(withdrawn.select("reference").distinct()), "reference", "left_semi"))
    deficits = keep(lost.groupBy(*keys).agg(F.count("*").alias("deficit")))
    most = own.groupBy(*keys).agg(F.count("*").alias("held")).join(deficits, keys).agg(F.max(F.col("held") + F.col("deficit"))).first()[0] or 1
    pool = materialize(eligible_pool(contributions).join(withdrawn, "reference", "left_anti"))
    is_area = F.col("prenom") == ledger_ops.AREA_FIRST_NAME
    people = deficits.where(~is_area)
    reps = representative_selection(contributions, bridge_rows, people, ledger, most, seed, pool, people)
    areas = area_selection(spark, contributions, postal_communes, ledger, most, seed, pool, deficits.where(is_area))
    picks = reps.select(*keys, "reference", "tier").unionByName(areas.select(
        F.col("area").alias("nom"), F.lit(ledger_ops.AREA_FIRST_NAME).alias("prenom"), "theme", "reference", "tier"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("reference"))
    drawn = picks.withColumn("place", place).withColumnRenamed("reference", "replacement")
    return lost.withColumn("place", place).join(drawn, [*keys, "place"], "left").select(
        "nom", "prenom", "reference", "theme", "replacement", "tier")


def area_pool_sizes(spark: SparkSession, eligible_refs: DataFrame, areas: DataFrame) -> DataFrame:
    """Area and parent candidate pool sizes per area key and theme."""
    keyed = areas.select("area", codes.parent_area(F.col("area")).alias("parent"))
    lengths = sorted(set(_lengths(keyed, "area")) | set(_lengths(keyed, "parent")))
    counts = (prefix_pool(eligible_refs, lengths)
              .groupBy("prefix", "theme").agg(F.count(F.lit(1)).alias("n")))
    grid = keyed.select("area", "parent", F.explode(text.themes_column()).alias("theme"))
    area_counts = counts.select(F.col("prefix").alias("area"), "theme", F.col("n").alias("area_pool"))
    parent_counts = counts.select(F.col("prefix").alias("parent"), "theme", F.col("n").alias("parent_pool"))
    return (grid.join(area_counts, ["area", "theme"], "left").join(parent_counts, ["parent", "theme"], "left")
            .select("area", "theme", "parent",
                    F.coalesce("area_pool", F.lit(0)).cast("bigint").alias("area_pool"),
                    F.coalesce("parent_pool", F.lit(0)).cast("bigint").alias("parent_pool")))

"""Frequent itemsets and association rules on DataFrames.

Definitions, for N baskets:

- ``support(X) = count(X) / N`` where count(X) is the number of baskets
  holding every item of X; the empty set has support 1.
- ``confidence(A -> B) = support(A u B) / support(A)``.
- ``lift(A -> B) = confidence / support(B)``.

All quantities are doubles computed in that order and are never rounded
before a threshold is applied, so ``(1/100) / (10/100)`` stays just below
0.1 as it does in plain floating point.

Itemsets are mined level by level (Agrawal and Srikant, VLDB 1994) with
partial aggregates over stored baskets (see :func:`levelwise_itemsets`):
on the shop's baskets it beats MLlib's FP-growth (Li et al., RecSys 2008),
which remains available as ``method="fpgrowth"``, and it spills like any
aggregate instead of holding FP-trees in memory. A support
threshold is first turned into the smallest basket count that meets it, so
no rounding of ``min_support * N`` can drop an itemset exactly at the
threshold; a cap on itemset length stops the levels early.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators.lines import each_with_later, join_by_item, stored_baskets
from shelfwise.session import stored

RULE_COLUMNS = ["antecedent", "consequent", "support", "confidence", "lift"]


def min_count_for_support(n_baskets: int, min_support: float) -> int:
    """Smallest basket count c with ``c / n_baskets >= min_support`` in doubles."""
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    if n_baskets <= 0:
        return 1
    c = max(1, math.ceil(min_support * n_baskets))
    while c > 1 and (c - 1) / n_baskets >= min_support:
        c -= 1
    while c / n_baskets < min_support:
        c += 1
    return c


def item_supports(items_long: DataFrame, n_baskets: int | None = None) -> DataFrame:
    """``(item, freq, support)`` for every item of the long-form baskets.

    ``items_long`` holds distinct ``(order_id, item)`` pairs. The count of a
    hot item (one held by most baskets) is a partial aggregate, so it never
    lands on one task.
    """
    if n_baskets is None:
        n_baskets = items_long.select("order_id").distinct().count()
    return (
        items_long.groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
        .withColumn("support", F.col("freq") / F.lit(float(n_baskets)))
    )


def levelwise_itemsets(baskets: DataFrame, min_count: int, max_length: int | None = None) -> DataFrame:
    """Frequent itemsets level by level (Apriori) as DataFrame operations.

    ``baskets`` holds one row per basket with its distinct ``items``,
    ascending; it is read several times and should be stored. Level k keeps
    the *occurrences* of frequent k-itemsets, one row per (basket, itemset)
    with the itemset as k columns ``i1 < ... < ik`` and, in ``items``, the
    basket's larger items. Level k + 1 takes each of these in turn, so
    baskets are never joined or shuffled. Itemsets whose last k items are not
    frequent are left out before the rest are counted with a partial
    aggregate on fixed-width columns; only those counts move.

    Recovery: the occurrences and the counts of every level are stored in the
    session's output folder, so lineage stays short and a lost executor costs
    at most one level. The frequent itemsets of a level are few, however many
    baskets there are, and stored: Spark sees their size and broadcasts them.
    Returns ``(items, freq)`` with items sorted ascending.
    """
    cols, results = ["i1"], []
    candidates = each_with_later(baskets.select("items"), "i1")
    while True:
        counts = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("freq"))
        level = stored(counts.where(F.col("freq") >= min_count), "itemsets")
        results.append(level.select(F.array(*cols).alias("items"), "freq"))
        if len(cols) == max_length or level.isEmpty():
            break
        occurrences = candidates.where(F.size("items") > 0).join(level.select(*cols), cols, "left_semi")
        if len(cols) > 1:
            occurrences = stored(occurrences, "occurrences")
        cols = [*cols, f"i{len(cols) + 1}"]
        candidates = each_with_later(occurrences, cols[-1]).join(level.drop("freq").toDF(*cols[1:]), cols[1:], "left_semi")
        candidates = candidates.select(*cols, "items")
    out = results[0]
    for level in results[1:]:
        out = out.unionByName(level)
    return stored(out, "itemsets")


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = 0.1,
    max_length: int | None = None,
    n_baskets: int | None = None,
    method: str = "levelwise",
) -> DataFrame:
    """Every itemset with ``support >= min_support``: ``(items, freq, support)``.

    ``baskets`` is either one row per basket (``order_id``, ``items``) or the
    long form, distinct ``(order_id, item)`` pairs. ``items`` of the result
    are sorted ascending; ``max_length`` of ``None`` or 0 means no cap.
    ``method`` is ``"levelwise"`` (DataFrame aggregates, see
    :func:`levelwise_itemsets`) or ``"fpgrowth"`` (MLlib's parallel
    FP-growth). The support threshold is first turned into the smallest
    basket count that meets it in doubles.
    """
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    source = stored_baskets(baskets)
    if n_baskets is None:
        n_baskets = source.count()
    if n_baskets == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, freq bigint, support double")
    min_count = min_count_for_support(n_baskets, min_support)
    cap = max_length if max_length else None
    if method == "fpgrowth":
        model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_baskets, minConfidence=1.0).fit(
            source.select("items")
        )
        out = model.freqItemsets.where(F.col("freq") >= min_count)
        if cap is not None:
            out = out.where(F.size("items") <= cap)
        out = out.select(F.array_sort("items").alias("items"), "freq")
    elif method == "levelwise":
        out = levelwise_itemsets(source, min_count, cap)
    else:
        raise ValueError(f"unknown method {method!r}")
    return out.select(
        "items",
        F.col("freq").cast("long").alias("freq"),
        (F.col("freq") / F.lit(float(n_baskets))).alias("support"),
    )


def itemset_splits(itemsets: DataFrame) -> DataFrame:
    """All ``2^n - 1`` splits of each itemset into antecedent and consequent.

    The consequent is the non-empty subset picked by a bit mask over the
    sorted items; the antecedent is the rest and may be empty.
    """
    masked = itemsets.withColumn("mask", F.explode(F.expr("sequence(1L, shiftleft(1L, size(items)) - 1L)")))
    return masked.select(
        "items",
        "support",
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1L = 0L)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1L = 1L)").alias("consequent"),
    )


def association_rules(itemsets: DataFrame, include_empty_antecedent: bool = True) -> DataFrame:
    """Every rule of every frequent itemset, multi-item consequents included.

    Columns: ``items, antecedent, consequent, support, confidence, lift,
    antecedent_support, consequent_support``. Both sides' supports come from
    equi-joins back to the itemset table: every subset of a frequent itemset
    is frequent, so the lookups always succeed (the empty antecedent has
    support 1). AQE picks broadcast or shuffle for these joins from the
    itemset table's real size.
    """
    splits = itemset_splits(itemsets)
    if not include_empty_antecedent:
        splits = splits.where(F.size("antecedent") > 0)
    sup = itemsets.select("items", "support")
    ante = sup.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support"))
    cons = sup.select(F.col("items").alias("consequent"), F.col("support").alias("consequent_support"))
    rules = (
        splits.join(ante, "antecedent", "left")
        .join(cons, "consequent", "inner")
        .withColumn(
            "antecedent_support",
            F.when(F.size("antecedent") == 0, F.lit(1.0)).otherwise(F.col("antecedent_support")),
        )
        .withColumn("confidence", F.col("support") / F.col("antecedent_support"))
        .withColumn("lift", F.col("confidence") / F.col("consequent_support"))
    )
    return rules.select(
        "items",
        "antecedent",
        "consequent",
        "support",
        "confidence",
        "lift",
        "antecedent_support",
        "consequent_support",
    )


def rule_metrics(rules: DataFrame, min_confidence: float = 0.001) -> DataFrame:
    """Rules with both sides non-empty, scored with leverage and conviction.

    ``conviction = (1 - consequent_support) / (1 - confidence)`` is NULL
    when the confidence is 1 (an infinite conviction).
    """
    r = rules.where((F.size("antecedent") > 0) & (F.col("confidence") >= min_confidence))
    return r.select(
        "antecedent",
        "consequent",
        "antecedent_support",
        "consequent_support",
        "support",
        "confidence",
        "lift",
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(F.col("confidence") == 1.0, F.lit(None).cast("double"))
        .otherwise((1.0 - F.col("consequent_support")) / (1.0 - F.col("confidence")))
        .alias("conviction"),
    )


def filter_rules(rules: DataFrame, min_confidence: float = 0.0, min_lift: float = 0.0) -> DataFrame:
    """Rules at or above both thresholds."""
    return rules.where((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift))


def positive_rules(rules: DataFrame) -> DataFrame:
    """Rules with lift strictly above 1."""
    return rules.where(F.col("lift") > 1.0)


def nest_relations(rules: DataFrame) -> DataFrame:
    """Group kept rules under their itemset as ``ordered_statistics``.

    Rules are ordered by antecedent size, then antecedent element by
    element. An itemset holds at most ``2^n - 1`` rules, the size of the
    answer itself.
    """
    stat = F.struct(
        F.size("antecedent").alias("n"),
        F.col("antecedent").alias("items_base"),
        F.col("consequent").alias("items_add"),
        F.col("confidence").alias("confidence"),
        F.col("lift").alias("lift"),
    )
    return (
        rules.groupBy("items", "support")
        .agg(F.array_sort(F.collect_list(stat)).alias("stats"))
        .select(
            "items",
            "support",
            F.transform(
                "stats",
                lambda s: F.struct(
                    s["items_base"].alias("items_base"),
                    s["items_add"].alias("items_add"),
                    s["confidence"].alias("confidence"),
                    s["lift"].alias("lift"),
                ),
            ).alias("ordered_statistics"),
        )
    )


def mine_relations(
    baskets: DataFrame,
    min_support: float = 0.1,
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
    max_length: int | None = None,
    n_baskets: int | None = None,
) -> DataFrame:
    """Itemsets with their rules that pass both thresholds, nested.

    Itemsets left with no rule drop out. A non-positive ``min_support`` is a
    ``ValueError``.
    """
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    itemsets = frequent_itemsets(baskets, min_support, max_length, n_baskets)
    rules = filter_rules(association_rules(itemsets), min_confidence, min_lift)
    return nest_relations(rules)


def multi_item_relations(relations: DataFrame) -> DataFrame:
    """Relations whose itemset holds two or more items."""
    return relations.where(F.size("items") > 1)


def rule_coverage(relations: DataFrame) -> DataFrame:
    """One row: the distinct items found in any relation, sorted, and their count.

    The distinct items are computed by a distributed ``distinct``; only that
    set, bounded by the number of frequent items, is gathered into the row.
    """
    distinct_items = relations.select(F.explode("items").alias("item")).distinct()
    return distinct_items.agg(
        F.count("item").alias("n_items"),
        F.array_sort(F.collect_list("item")).alias("items"),
    ).select(F.col("n_items").cast("long").alias("n_items"), "items")


def item_affinity(rules: DataFrame) -> DataFrame:
    """Highest confidence per (antecedent item, consequent item) pair.

    A rule ``{a, b} -> {c}`` gives its full confidence to both ``a -> c`` and
    ``b -> c``. The max is a partial aggregate before the shuffle.
    """
    return (
        rules.select(
            F.explode("antecedent").alias("item"),
            "consequent",
            "confidence",
        )
        .select("item", F.explode("consequent").alias("related_item"), "confidence")
        .groupBy("item", "related_item")
        .agg(F.max("confidence").alias("confidence"))
    )


def encode_baskets(items_long: DataFrame) -> DataFrame:
    """Sparse one-hot rows over the sorted item vocabulary.

    The vocabulary number of an item is its rank among all distinct items.
    It is a global rank over the distinct items only, which the catalog
    bounds, so it is broadcast to the lines.
    Columns: ``order_id, size, indices`` with indices ascending.
    """
    vocab = items_long.select("item").distinct()
    vocab = vocab.withColumn("index", (F.row_number().over(Window.orderBy("item")) - 1).cast("int"))
    size = vocab.count()
    return (
        items_long.join(F.broadcast(vocab), "item")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("index")).alias("indices"))
        .select("order_id", F.lit(size).cast("int").alias("size"), "indices")
    )


def itemset_support(
    items_long: DataFrame,
    itemsets: DataFrame,
    id_col: str,
    n_baskets: int | None = None,
) -> DataFrame:
    """Support of arbitrary itemsets, frequent or not: ``(id_col, items, support)``.

    ``items_long`` holds the baskets as distinct ``(order_id, item)`` pairs;
    ``itemsets`` holds ``id_col`` and ``items``. The empty set has support
    1.0, a set with an item found in no basket 0.0. Equal sets are counted
    once. Each set is matched on the pair of its two rarest items, and only the
    baskets that hold the pair are checked against the whole set: pairs within
    baskets grow with the baskets alone, however many sets there are, and a
    popular item never multiplies the work.
    """
    if n_baskets is None:
        n_baskets = items_long.select("order_id").distinct().count()
    freq = items_long.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    members = itemsets.select("items").distinct().select("items", F.explode(F.array_distinct("items")).alias("item"))
    found = F.struct(F.coalesce("freq", F.lit(0)).alias("freq"), F.col("item"))
    sets = members.join(freq, "item", "left").groupBy("items").agg(F.array_sort(F.collect_list(found)).alias("rarest"))
    sets = sets.where(F.col("rarest")[0]["freq"] > 0)
    singles = sets.where(F.size("rarest") == 1).select("items", F.col("rarest")[0]["freq"].alias("count"))
    first, second = F.col("rarest")[0]["item"], F.col("rarest")[1]["item"]
    multi = sets.where(F.size("rarest") >= 2).select(
        "items", F.least(first, second).alias("item"), F.greatest(first, second).alias("other")
    )
    others = items_long.select("order_id", F.col("item").alias("other"))
    pairs = items_long.join(others, "order_id").where(F.col("item") < F.col("other"))
    candidates = join_by_item(pairs, multi, "order_id", ("item", "other")).select("order_id", "items")
    basket_arrays = items_long.groupBy("order_id").agg(F.collect_list("item").alias("basket"))
    matched = candidates.join(basket_arrays, "order_id").where(F.size(F.array_except("items", "basket")) == 0)
    counts = singles.unionByName(matched.groupBy("items").agg(F.count(F.lit(1)).alias("count")))
    n = F.lit(float(n_baskets)) if n_baskets else F.lit(None).cast("double")
    return itemsets.select(id_col, "items").join(counts, "items", "left").select(
        id_col,
        F.array_sort("items").alias("items"),
        F.when(F.size("items") == 0, F.lit(1.0))
        .otherwise(F.coalesce(F.col("count"), F.lit(0)) / n)
        .alias("support"),
    )

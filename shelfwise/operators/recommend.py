"""Recommendations: basket completion, item-to-item, segment and popular lists.

Joining baskets to rules on a hot item (one held by most baskets) would pair
every such basket with every rule that mentions it. Basket completion
therefore joins each rule on its *rarest* antecedent item only, and checks
the rest of the antecedent against the basket's own item array, so the
work is bounded by how often the rarest item is bought.

Segment and popular lists are model tables of a known size (k clusters of
n products, or the top n products), so they are broadcast; the users,
carts and visits they are matched with are never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.operators.carts import DAY_MICROS
from shelfwise.operators.catalog import paginate_by_key
from shelfwise.operators.lines import join_by_item
from shelfwise.operators.ranking import sample_candidates
from shelfwise.session import reliable_checkpoint


def flatten_relations(relations: DataFrame) -> DataFrame:
    """Relations as flat rules: ``items, support, antecedent, consequent, confidence, lift``."""
    return relations.select("items", "support", F.explode("ordered_statistics").alias("r")).select(
        "items",
        "support",
        F.col("r.items_base").alias("antecedent"),
        F.col("r.items_add").alias("consequent"),
        F.col("r.confidence").alias("confidence"),
        F.col("r.lift").alias("lift"),
    )


def _item_counts(basket_lines: DataFrame) -> DataFrame:
    return basket_lines.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))


def complete_baskets(
    basket_lines: DataFrame,
    relations: DataFrame,
    min_confidence: float = 0.1,
    basket_col: str = "order_id",
) -> DataFrame:
    """Products that complete each basket: ``(basket_col, product_id)``.

    ``basket_lines`` holds distinct ``(basket_col, item)`` pairs. A rule fires
    for a basket when its itemset overlaps the basket, its confidence is at
    least ``min_confidence`` and its antecedent (possibly empty) lies inside
    the basket; its consequent items not in the basket are suggested.
    """
    rules = flatten_relations(relations).where(F.col("confidence") >= min_confidence)
    rules = rules.withColumn("rule_id", F.struct("items", "antecedent"))
    basket_arrays = basket_lines.groupBy(basket_col).agg(F.collect_list("item").alias("_basket_items"))

    # Rules with an antecedent: join on its rarest item, then check the rest.
    with_ante = rules.where(F.size("antecedent") > 0)
    pivots = (
        with_ante.select("rule_id", F.explode("antecedent").alias("item"))
        .join(_item_counts(basket_lines), "item", "left")
        .groupBy("rule_id")
        .agg(F.min(F.struct(F.coalesce("freq", F.lit(0)).alias("freq"), "item")).alias("p"))
        .select("rule_id", F.col("p.item").alias("item"))
    )
    candidates = join_by_item(basket_lines, pivots, basket_col).select(basket_col, "rule_id")
    fired = (
        candidates.join(with_ante.select("rule_id", "antecedent", "consequent"), "rule_id", "inner")
        .join(basket_arrays, basket_col, "inner")
        .where(F.size(F.array_except("antecedent", "_basket_items")) == 0)
        .select(basket_col, "consequent", "_basket_items")
    )

    # Rules with an empty antecedent fire when the itemset overlaps the
    # basket. Their confidence is the itemset's support, so only itemsets in
    # at least a min_confidence share of baskets take part.
    empty = rules.where(F.size("antecedent") == 0).select("rule_id", "items", "consequent")
    overlap = (
        join_by_item(basket_lines, empty.select("rule_id", F.explode("items").alias("item")), basket_col)
        .select(basket_col, "rule_id")
        .distinct()
        .join(empty.select("rule_id", "consequent"), "rule_id", "inner")
        .join(basket_arrays, basket_col, "inner")
        .select(basket_col, "consequent", "_basket_items")
    )
    suggested = fired.unionByName(overlap).select(
        basket_col, F.explode(F.array_except("consequent", "_basket_items")).alias("product_id")
    )
    return suggested.distinct()


def completion_sweep(items: DataFrame, relations: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Basket completion for every one-item and two-item basket of ``items``.

    ``items`` (one ``item`` column) is the set of products found in the
    relations, which is bounded by ``mean basket size / min_support`` and
    not by the number of orders; the pairs of that set are the baskets the
    sweep is asked about, so they are enumerated once, as a broadcast
    nested-loop join on ``a < b`` of that bounded set, and checkpointed:
    the completion step reads them several times.
    """
    single = items.select(F.array("item").alias("basket"))
    a = items.select(F.col("item").alias("a"))
    b = F.broadcast(items.select(F.col("item").alias("b")))
    pairs = a.join(b, F.col("a") < F.col("b")).select(F.array("a", "b").alias("basket"))
    baskets = single.unionByName(pairs)
    basket_lines = reliable_checkpoint(baskets.select("basket", F.explode("basket").alias("item")))
    suggested = complete_baskets(basket_lines, relations, min_confidence, basket_col="basket")
    return suggested.groupBy("basket").agg(
        F.array_sort(F.collect_set("product_id")).alias("predicted")
    )


def _catalog(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Products whose department is known, with the department's name."""
    return products.select("product_id", "product_name", "aisle_id", "department_id").join(
        F.broadcast(departments.select("department_id", "department")), "department_id", "inner"
    )


def cart_recommendations(
    cart_items: DataFrame,
    edges: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    limit: int = 100,
    rank_by: str = "product_id",
    exclude_cart: bool = False,
) -> DataFrame:
    """Products related to any cart item, the ``limit`` best per user.

    Candidates keep their highest edge confidence; candidates missing from
    the catalog drop out. By default products already in the cart stay and
    the ``limit`` highest product ids are kept, rank 1 for the highest, as
    the shop's cart page shows them; ``rank_by="confidence"`` ranks by
    confidence (ties to the higher id) and ``exclude_cart=True`` leaves out
    what the cart already holds.

    With the default ranking an item's edges are first cut to its
    ``limit`` highest known related ids: a candidate among a user's top
    ``limit`` is among the top ``limit`` of every item that points to it,
    so the cut is exact and bounds the join at ``limit`` rows per cart item,
    however popular the item.
    """
    if rank_by not in ("product_id", "confidence"):
        raise ValueError("rank_by must be 'product_id' or 'confidence'")
    catalog = _catalog(products, departments)
    known_edges = edges.join(
        F.broadcast(catalog.select(F.col("product_id").alias("related_item"))), "related_item", "left_semi"
    )
    cart = cart_items.select("user_id", F.col("product_id").alias("item")).dropDuplicates()
    if rank_by == "product_id" and not exclude_cart:
        w_item = Window.partitionBy("item").orderBy(F.col("related_item").desc())
        known_edges = known_edges.withColumn("_r", F.row_number().over(w_item)).where(F.col("_r") <= limit)
    cands = (
        cart.join(known_edges, "item", "inner")
        .groupBy("user_id", "related_item")
        .agg(F.max("confidence").alias("confidence"))
        .select("user_id", F.col("related_item").alias("product_id"), "confidence")
    )
    if exclude_cart:
        cands = cands.join(cart.select("user_id", F.col("item").alias("product_id")), ["user_id", "product_id"], "left_anti")
    order = (
        [F.col("product_id").desc()]
        if rank_by == "product_id"
        else [F.col("confidence").desc(), F.col("product_id").desc()]
    )
    ranked = paginate_by_key(cands, ["user_id"], order, limit, 1).withColumnRenamed("position", "rank")
    return ranked.join(F.broadcast(catalog), "product_id", "inner").select(
        "user_id", "product_id", "confidence", "rank", "product_name", "aisle_id", "department"
    )


def recommend_for_users(
    users: DataFrame,
    user_segments: DataFrame,
    bestsellers: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    n: int = 20,
    seed: int = 42,
) -> DataFrame:
    """n products from each user's segment list, with catalog details.

    A user unknown to the export is served segment 0. When the list is
    longer than n, the n products with the smallest MD5 of
    ``seed:user_id:product_id`` are taken. Products missing from the
    catalog drop out; the rest are ranked by product id descending.
    """
    lists = bestsellers.groupBy("cluster").agg(F.collect_list("product_id").alias("candidates"))
    seg = users.select("user_id").distinct().join(user_segments, "user_id", "left").select(
        "user_id", F.coalesce("cluster", F.lit(0)).cast("int").alias("cluster")
    )
    picked = sample_candidates(seg, "user_id", lists, ["cluster"], n, seed).join(seg, "user_id", "inner")
    known = picked.join(F.broadcast(_catalog(products, departments)), "product_id", "inner")
    w = Window.partitionBy("user_id").orderBy(F.col("product_id").desc())
    return known.select(
        "user_id",
        "cluster",
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "aisle_id",
        "department",
    )


def recommend_for_visitors(
    visits: DataFrame,
    user_segments: DataFrame,
    bestsellers: DataFrame,
    top_products: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    n: int = 4,
    seed: int = 42,
) -> DataFrame:
    """n products per home-page visit: the visitor's segment list, or the popular list.

    A signed-in visitor unknown to the export gets segment 0; an anonymous
    visit draws from the overall best sellers. The n candidates with the
    smallest MD5 of ``seed:visit_id:product_id`` are taken, then those
    missing from the catalog drop out, so a visit may show fewer than n.
    The lists (k segment lists and one popular list) are broadcast, so
    visits are shuffled without their candidates
    (see :func:`shelfwise.operators.ranking.sample_candidates`).
    """
    seg_lists = bestsellers.groupBy("cluster").agg(F.collect_list("product_id").alias("candidates"))
    seg_lists = seg_lists.select(F.lit(False).alias("anonymous"), "cluster", "candidates")
    popular = top_products.agg(F.collect_list("product_id").alias("candidates")).select(
        F.lit(True).alias("anonymous"), F.lit(0).cast("int").alias("cluster"), "candidates"
    )
    lists = seg_lists.unionByName(popular)
    # Anonymous visits, a large share of all, take no part in the join on the user.
    signed_in = visits.where(F.col("user_id").isNotNull()).select("visit_id", "user_id")
    signed_in = signed_in.join(user_segments, "user_id", "left").select(
        "visit_id", F.lit(False).alias("anonymous"), F.coalesce("cluster", F.lit(0)).cast("int").alias("cluster")
    )
    anonymous = visits.where(F.col("user_id").isNull()).select(
        "visit_id", F.lit(True).alias("anonymous"), F.lit(0).cast("int").alias("cluster")
    )
    v = signed_in.unionByName(anonymous)
    picked = sample_candidates(v, "visit_id", lists, ["anonymous", "cluster"], n, seed)
    return picked.join(F.broadcast(_catalog(products, departments)), "product_id", "inner").select(
        "visit_id", "product_id", "product_name"
    )


def recommendation_uptake(shown: DataFrame, events: DataFrame, within_days: int = 7) -> DataFrame:
    """How often a product shown to a user is then put in the cart.

    ``shown`` holds ``(visit_id, ts, user_id, product_id)``. An add counts for
    the latest showing of its product to its user, if that was less than
    ``within_days`` before. Returns ``(product_id, shown, adds, taken,
    uptake)``, ``taken`` being the showings with an add.

    Time is cut into spans of ``within_days`` and each showing also stands in
    the span after its own, so one user's long history is many small groups.
    """
    span = within_days * DAY_MICROS
    adds = events.where((F.col("action") == "add") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    adds = adds.select("event_id", "user_id", "product_id", F.unix_micros("ts").alias("us")).distinct()
    adds = adds.select("user_id", "product_id", "us", F.lit(None).cast("bigint").alias("visit_id"))
    shows = shown.select("user_id", "product_id", F.unix_micros("ts").alias("us"), "visit_id")
    own_span = F.floor(F.col("us") / F.lit(span))
    both = shows.withColumn("span", F.explode(F.array(own_span, own_span + 1))).unionByName(adds.withColumn("span", own_span))
    # At one moment a showing comes before an add, the later visit last.
    order = Window.partitionBy("user_id", "product_id", "span").orderBy("us", F.col("visit_id").asc_nulls_last())
    latest = F.last(F.when(F.col("visit_id").isNotNull(), F.struct("us", "visit_id")), ignorenulls=True)
    latest = latest.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = both.withColumn("latest", latest).where(
        F.col("visit_id").isNull() & (F.col("us") - F.col("latest.us") < F.lit(span))
    )
    taken = credited.groupBy("product_id", F.col("latest.visit_id").alias("visit_id")).agg(F.count(F.lit(1)).alias("n"))
    taken = taken.groupBy("product_id").agg(F.sum("n").alias("adds"), F.count(F.lit(1)).alias("taken"))
    counts = shown.groupBy("product_id").agg(F.count(F.lit(1)).alias("shown")).join(taken, "product_id", "left")
    return counts.select(
        "product_id",
        "shown",
        F.coalesce("adds", F.lit(0)).cast("bigint").alias("adds"),
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        (F.coalesce("taken", F.lit(0)) / F.col("shown")).alias("uptake"),
    )

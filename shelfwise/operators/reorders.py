"""Which of their earlier products a customer buys again in their next order.

Every distinct product of a customer's prior orders is a candidate for each of
their target orders. What is known of it before that order, such as how often,
how regularly and how recently the customer bought it and how often others buy it
again, goes into a logistic regression. Customers are dealt into folds, and
those of a fold are scored by a model that was fitted without them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.session import reliable_checkpoint, stored
from shelfwise.tables import by_order, clean_gap, distinct_lines, line_parts

FOLDS = 3
KEYS = ["order_id", "product_id", "user_id", "eval_set"]
#: Holds the weights of the standardised features down.
PENALTY = 1e-4
#: A fit ends with the step that lowers the mean log loss by about half of this or less, or after so many steps.
LEAST_STEP = 1e-8
MOST_STEPS = 50
#: Rows, about, whose fits give the steps over all rows their start.
STARTING_ROWS = 200_000
#: Probabilities are held to this distance from 0 and 1 before their logarithm is taken.
LEAST_PROBABILITY = 1e-6


def reorder_candidates(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per target order and earlier product: ``KEYS``, the features and ``label``.

    Target orders are those marked ``train`` or ``test``; ``label`` tells whether a
    train order holds the product and is NULL for test orders. Features come from
    the customer's ``prior`` orders, all customers' use of the product, and the
    target order's gap, never from its lines.
    """
    lines = distinct_lines(order_lines).select("order_id", "product_id", "add_to_cart_order")
    prior = shop_orders.where("eval_set = 'prior'").select("order_id", "user_id", "order_number")
    facts = prior.join(lines, "order_id").repartition(line_parts(order_lines), "user_id")
    bought = facts.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("times"),
        F.min("order_number").alias("first"),
        F.max("order_number").alias("last"),
        F.avg("add_to_cart_order").alias("place"),
    )
    of_user = Window.partitionBy("user_id")
    bought = bought.select(
        "*",
        F.sum("times").over(of_user).alias("user_lines"),
        F.count(F.lit(1)).over(of_user).alias("user_products"),
        F.max("last").over(of_user).alias("orders"),
    )
    bought = stored(bought, "bought")
    products = bought.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.col("times") - 1).alias("repeats"),
        F.sum(F.col("orders") - F.col("first")).alias("chances"),
    )
    targets = shop_orders.where("eval_set IN ('train', 'test')").select(
        "order_id", "user_id", "eval_set", F.coalesce(clean_gap(), F.lit(0)).alias("gap")
    )
    # An order's products travel with it, so that candidates are not shuffled to find their labels.
    held = by_order(order_lines.select("order_id", "product_id")).join(targets.where("eval_set = 'train'").select("order_id"), "order_id")
    held = held.groupBy("order_id").agg(F.collect_set("product_id").alias("held"))
    candidates = targets.join(held, "order_id", "left").join(bought, "user_id").join(F.broadcast(products), "product_id")
    holds = F.coalesce(F.array_contains("held", F.col("product_id")), F.lit(False)).cast("double")
    label = F.when(F.col("eval_set") == "train", holds)
    return candidates.select(*KEYS, label.alias("label"), *[c.cast("double").alias(name) for name, c in features().items()])


def features() -> dict[str, Column]:
    """What the model sees of a candidate, as names and expressions."""
    c = F.col
    since_first, since_last = c("orders") - c("first"), c("orders") - c("last")
    rhythm = (c("last") - c("first") + 1) / c("times")
    return {
        "share_of_orders": F.log((c("times") + 0.5) / (c("orders") - c("times") + 1.0)),
        "share_since_first": F.log((c("times") - 0.5) / (since_first - c("times") + 2.0)),
        "times": F.log(c("times")),
        "once": (c("times") == 1).cast("int"),
        "since_last": F.log(since_last + 1.0),
        "in_last_order": (since_last == 0).cast("int"),
        "overdue": F.log((since_last + 1.0) / rhythm),
        "place": F.log(F.greatest(c("place"), F.lit(0)) + 1.0),
        "user_repeats": F.log((c("user_lines") - c("user_products") + 1.0) / c("user_products")),
        "basket_size": F.log(c("user_lines") / c("orders")),
        "orders": F.log(c("orders")),
        "product_repeats": F.log((c("repeats") + 1.0) / (F.greatest(c("chances") - c("repeats"), F.lit(0)) + 10.0)),
        "product_buyers": F.log(c("buyers")),
        "gap": F.log(F.greatest(c("gap"), F.lit(0)) + 1.0),
    }


def likelihood_sums(labelled: DataFrame, fits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """What a step of every fit needs, from one pass over the rows.

    ``fits`` gives an intercept and weights for each fit; fit ``i`` leaves out the rows of
    ``fold`` i. The result has a row for the intercept and each feature: the second
    derivatives of the log loss, the first one, and the products with the other inputs.
    """
    names = list(features())
    width = len(names) + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {fit: np.zeros((width, 2 * width + 1)) for fit in fits}
        for batch in batches:
            fold, label = batch["fold"].to_numpy(), batch["label"].to_numpy()
            x = np.column_stack([np.ones(len(batch)), batch[names].to_numpy(dtype="float64")])
            for fit, weights in fits.items():
                own, y = x[fold != fit], label[fold != fit]
                p = 1 / (1 + np.exp(-np.clip(own @ weights, -500, 500)))
                sums[fit] += np.hstack([own.T @ (own * (p * (1 - p))[:, None]), (own.T @ (p - y))[:, None], own.T @ own])
        rows = [(fit, place, value) for fit, table in sums.items() for place, value in enumerate(table.ravel())]
        yield pd.DataFrame(rows, columns=["fit", "place", "value"])

    parts = labelled.select("fold", "label", *names).mapInPandas(add_up, "fit int, place int, value double")
    whole = parts.groupBy("fit", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["fit", "place"])
    return {fit: own["value"].to_numpy().reshape(width, -1) for fit, own in whole.groupby("fit")}


def fit_weights(labelled: DataFrame, folds: int) -> dict[int, np.ndarray]:
    """Intercept and weights of logistic regressions on the candidates of train orders.

    Fit ``i`` is made without the rows of ``fold`` i, and fit ``folds`` with all rows; one
    without rows is left out. The fits begin with those of some customers, which
    leaves few steps over all rows, however many there are.
    """
    start = {fit: np.zeros(len(features()) + 1) for fit in range(folds + 1)}
    share = labelled.count() // STARTING_ROWS
    if share > 1:
        some = labelled.where(F.pmod(F.xxhash64(F.lit("start"), "user_id"), F.lit(share)) == 0)
        start |= newton_steps(stored(some, "reorders_start"), start)
    return newton_steps(labelled, start)


def newton_steps(labelled: DataFrame, start: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The fits with rows, from their weights in ``start``; all of them share each pass over the rows."""
    width = len(features()) + 1
    active, done = dict(start), {}
    for _ in range(MOST_STEPS):
        sums = likelihood_sums(labelled, active)
        active = {fit: weights for fit, weights in active.items() if fit in sums and sums[fit][0, width + 1] > 0}
        for fit, weights in list(active.items()):
            second, first, squares = np.split(sums[fit], [width, width + 1], axis=1)
            n = squares[0, 0]
            held = PENALTY * np.maximum(np.diag(squares) / n - (squares[0] / n) ** 2, 0)
            slope = first[:, 0] / n + held * weights
            step = np.linalg.lstsq(second / n + np.diag(held), slope, rcond=None)[0]
            # Far from the goal a full step may lead beyond it.
            done[fit] = active[fit] = weights - step / (1 + np.sqrt(max(slope @ step, 0)))
            if slope @ step <= LEAST_STEP:
                del active[fit]
        if not active:
            break
    return done


def as_pipeline(spark: SparkSession, weights: np.ndarray) -> PipelineModel:
    """The regression as a pipeline that can be stored and applied to candidates.

    Both bounds of every weight are the weight itself, so any two rows give this model.
    """
    vector = VectorAssembler(inputCols=list(features()), outputCol="features")
    bounds = DenseMatrix(1, len(weights) - 1, weights[1:].tolist())
    intercept = Vectors.dense(weights[:1].tolist())
    fixed = LogisticRegression(
        lowerBoundsOnCoefficients=bounds, upperBoundsOnCoefficients=bounds, lowerBoundsOnIntercepts=intercept, upperBoundsOnIntercepts=intercept
    )
    rows = spark.createDataFrame([(label, *[label] * len(features())) for label in (0.0, 1.0)], ["label", *features()])
    return Pipeline(stages=[vector, fixed]).fit(rows)


def probability(weights: np.ndarray | None) -> Column:
    """The model's probability of a candidate; without a model, the share of the customer's orders with the product."""
    if weights is None:
        odds = F.exp("share_of_orders")
        return odds / (1 + odds)
    score = F.lit(float(weights[0]))
    for name, weight in zip(features(), weights[1:]):
        score = score + F.col(name) * F.lit(float(weight))
    return 1 / (1 + F.exp(-score))


def predict_reorders(candidates: DataFrame, folds: int = FOLDS) -> tuple[DataFrame, PipelineModel | None]:
    """Every candidate with its ``probability``, and the model that scored the test orders.

    Candidates of train orders are scored by a model fitted on the other folds'
    customers, those of test orders by one fitted on all train orders. The
    candidates should be stored: each step of the fits reads them again.
    """
    fold = F.pmod(F.xxhash64("user_id"), F.lit(folds)).cast("int")
    fits = fit_weights(candidates.where("label IS NOT NULL").withColumn("fold", fold), folds)
    scored = F.when(F.col("label").isNull(), probability(fits.get(folds)))
    for i in range(folds):
        scored = scored.when(fold == i, probability(fits.get(i)))
    model = as_pipeline(candidates.sparkSession, fits[folds]) if folds in fits else None
    return candidates.withColumn("probability", scored), model


def prediction_quality(scored: DataFrame) -> DataFrame:
    """One row: ``n, positives, log_loss, baseline_log_loss, roc_area`` of the labelled rows.

    The baseline gives every row the overall share of positives.
    """
    labelled = scored.where(F.col("label").isNotNull())
    p = F.greatest(F.lit(LEAST_PROBABILITY), F.least(F.lit(1 - LEAST_PROBABILITY), "probability"))
    loss = F.when(F.col("label") == 1, -F.log(p)).otherwise(-F.log(1 - p))
    totals = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positives"), F.avg(loss).alias("log_loss"))
    share = F.col("positives") / F.col("n")
    baseline = -(share * F.log(share) + (1 - share) * F.log(1 - share))
    area = None
    # Rows whose probabilities agree to six places count as one with their number as its weight.
    alike = labelled.groupBy("label", F.round("probability", 6).alias("probability")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    alike = reliable_checkpoint(alike)
    if alike.select("label").distinct().count() == 2:
        area = BinaryClassificationEvaluator(rawPredictionCol="probability", weightCol="n").evaluate(alike)
    return totals.withColumn("baseline_log_loss", baseline).withColumn("roc_area", F.lit(area).cast("double"))

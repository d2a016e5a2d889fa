"""A daily demand model per product, fitted by least squares from sums.

A product's days enter the fit only through sums of products of their
features.  Spark adds these up in any order and place, so a fit costs one
aggregate however many days there are, and only a few dozen numbers per
product are solved.  Days held back for the test have sums of their own, which
give the model's error on them without a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import us_federal_holiday

HORIZON = 7
FEATURES = ["constant", "mean_7", "mean_28", "same_weekday", "weekend", "holiday"]
#: Weight of the pull towards zero for all coefficients but the constant, in days of average data.
RIDGE = 20.0


def calendar_demand(demand: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every day of each product from its first order to ``horizon`` days after the last day of all, as product_id, day and quantity.

    Days without an order have quantity 0, the coming ones null.
    """
    last = demand.agg(F.max("demand_date").alias("last")).scalar()
    spans = demand.groupBy("product_id").agg(F.min("demand_date").alias("first"))
    days = spans.select("product_id", F.explode(F.sequence("first", F.date_add(last, horizon))).alias("day"))
    known = demand.select("product_id", F.col("demand_date").alias("day"), F.col("quantity").cast("double").alias("quantity"))
    filled = days.join(known, ["product_id", "day"], "left").withColumn("last", last)
    return filled.select("product_id", "day", F.when(F.col("day") <= F.col("last"), F.coalesce("quantity", F.lit(0.0))).alias("quantity"))


def with_features(days: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Days with ``x``, their features: known ``horizon`` days ahead, so one model serves every coming day.

    The means cover the last 7 and 28 days known then; ``same_weekday`` is the
    mean of that weekday over the four weeks before.  Days without enough
    history have null features.
    """
    product = Window.partitionBy("product_id").orderBy("day")
    mean = lambda n: F.avg("quantity").over(product.rowsBetween(-horizon - n + 1, -horizon))
    weeks_ahead = -(-horizon // 7)
    weekday = sum((F.lag("quantity", 7 * (weeks_ahead + week)).over(product) for week in range(4)), F.lit(0.0)) / 4
    x = [F.lit(1.0), mean(7), mean(28), weekday, (F.weekday("day") >= 5).cast("double"), us_federal_holiday("day").cast("double")]
    enough = F.row_number().over(product) > horizon + 28
    featured = days.select("*", F.array(*x).alias("x"), F.lag("quantity", 7 * weeks_ahead).over(product).alias("last_week"), enough.alias("enough"))
    return featured.withColumn("x", F.when(F.col("enough"), F.col("x"))).drop("enough")


def _products(x: str) -> list[Column]:
    """The sums that a fit needs: products of all pairs of (features, quantity)."""
    value = [F.get(x, F.lit(i)) for i in range(len(FEATURES))] + [F.col("quantity")]
    return [F.coalesce(F.sum(a * b), F.lit(0.0)) for i, a in enumerate(value) for b in value[i:]]


def solve(sums: np.ndarray) -> np.ndarray:
    """Coefficients of every product (row) from its sums; a matrix per row, the quantity's products last."""
    k = len(FEATURES)
    days = np.maximum(sums[:, 0, 0], 1)[:, None]
    # A feature that never varies has no weight of its own; the least pull keeps the system solvable.
    pull = np.maximum(np.diagonal(sums, axis1=1, axis2=2)[:, :k] / days, 1e-6) * RIDGE
    pull[:, 0] = 1e-6
    return np.linalg.solve(sums[:, :k, :k] + pull[:, :, None] * np.eye(k), sums[:, :k, k:])[:, :, 0]


def fit_models(featured: DataFrame, holdout_days: int) -> DataFrame:
    """A model per product: coefficients, days, and on the held-out last days its and last week's root mean squared error.

    The errors belong to a model fitted without the held-out days, the
    coefficients to one fitted on all.
    """
    known = featured.where("x IS NOT NULL AND quantity IS NOT NULL")
    first_held = F.date_sub(known.agg(F.max("day")).scalar(), holdout_days - 1)
    naive = F.sum(F.pow(F.col("quantity") - F.col("last_week"), 2))
    halves = known.withColumn("held", F.col("day") >= first_held).groupBy("product_id", "held").agg(F.array(*_products("x")).alias("sums"), naive.alias("naive"))
    pick = lambda column, held: F.first(F.when(F.col("held") == held, F.col(column)), ignorenulls=True)
    none = F.array_repeat(F.lit(0.0), (len(FEATURES) + 1) * (len(FEATURES) + 2) // 2)
    products = halves.groupBy("product_id").agg(F.coalesce(pick("sums", False), none).alias("early"), F.coalesce(pick("sums", True), none).alias("late"),
                                                pick("naive", True).alias("naive"))

    @F.arrow_udf("coefficients array<double>, squares double")
    def fit(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        size = len(FEATURES) + 1
        rows, columns = np.triu_indices(size)

        def square(sums: pa.Array) -> np.ndarray:
            out = np.zeros((len(sums), size, size))
            out[:, rows, columns] = out[:, columns, rows] = sums.flatten().to_numpy(zero_copy_only=False).reshape(len(sums), -1)
            return out

        for early, late in batches:
            before, held = square(early), square(late)
            trial = np.column_stack([solve(before), np.full(len(before), -1.0)]) if len(before) else np.empty((0, size))
            squares = np.einsum("ni,nij,nj->n", trial, held, trial)
            coefficients = solve(before + held) if len(before) else np.empty((0, size - 1))
            yield pa.StructArray.from_arrays([pa.array(coefficients.tolist(), pa.list_(pa.float64())), pa.array(squares)], ["coefficients", "squares"])

    fitted = products.withColumn("model", fit("early", "late"))
    held = F.get("late", F.lit(0))
    error = lambda squares: F.sqrt(F.greatest(F.try_divide(squares, held), F.lit(0.0)))
    return fitted.select("product_id", "model.coefficients", (F.get("early", F.lit(0)) + held).cast("long").alias("days"),
                         held.cast("long").alias("held_out_days"), error(F.col("model.squares")).alias("model_rmse"), error(F.col("naive")).alias("last_week_rmse"))


def demand_forecast(demand: DataFrame, horizon: int = HORIZON, holdout_days: int = 28) -> DataFrame:
    """Forecast the coming days' demand of every product with enough history.

    One row per product and coming day: product_id, forecast_date, quantity
    (never below 0), and of the product's model days, held_out_days,
    model_rmse and last_week_rmse (see :func:`fit_models`).
    """
    featured = with_features(calendar_demand(demand, horizon), horizon)
    predicted = F.aggregate(F.zip_with("x", "coefficients", lambda x, b: x * b), F.lit(0.0), lambda total, part: total + part)
    return featured.where("quantity IS NULL AND x IS NOT NULL").join(fit_models(featured, holdout_days), "product_id").select(
        "product_id", F.col("day").alias("forecast_date"), F.greatest(predicted, F.lit(0.0)).alias("quantity"),
        "days", "held_out_days", "model_rmse", "last_week_rmse")

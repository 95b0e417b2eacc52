"""Jointly estimate seller and destination state effects on delivery time.

The model is days = mean + seller effect + state effect, fitted by ridge regression. It needs only
the count and total of each observed (seller, state) pair, called a cell. Given the state effects,
a seller's effect is its regularized mean residual. Substituting that leaves a linear system with
one unknown per state, regardless of the number of sellers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordertrail.functions.measures import days_to_hours
from ordertrail.operators.joins import skew_join
from ordertrail.session import materialize
from ordertrail.warehouse.star import get_order_seller_pairs, with_customer

# Convergence tolerance, relative to the initial residual norm.
_TOLERANCE = 1e-12


def seller_state_effects(
    items: DataFrame,
    stages: DataFrame,
    customers: DataFrame,
    penalty: float = 10.0,
    max_passes: int = 200,
) -> DataFrame:
    """Estimate delivery days per seller and per state, each adjusted for the other factor.

    The system is solved iteratively, with every vector held in a DataFrame. Convergence takes at
    most about one pass over the cells per state. Raises RuntimeError if `max_passes` is exceeded.
    """
    observations = with_customer(stages, customers).dropna(
        subset=["total_delivery_days", "customer_state"]
    )
    cells = materialize(
        get_order_seller_pairs(items)
        .join(observations, "order_id")
        .groupBy(col("seller_id").alias("seller"), col("customer_state").alias("state"))
        .agg(
            count("*").alias("n"),
            F.sum(days_to_hours("total_delivery_days")).alias("hours"),
        )
    )
    global_mean = cells.agg(F.sum("hours") / F.sum("n") / 24).first()[0] or 0.0
    cells = cells.withColumn("excess", col("hours") / 24 - col("n") * global_mean)

    fitted = skew_join(cells, _solve_state_effects(cells, penalty, max_passes), "state")
    effects = {
        "seller": _regularized_mean(col("excess") - col("n") * col("effect"), penalty),
        "state": F.max("effect"),
    }
    by_seller, by_state = (
        fitted.groupBy(lit(factor).alias("factor"), col(factor).alias("member")).agg(
            F.sum("n").alias("observation_count"),
            (global_mean + effect).alias("adjusted_days"),
        )
        for factor, effect in effects.items()
    )
    return by_seller.unionByName(by_state)


def _regularized_mean(total: Column, penalty: float) -> Column:
    return F.sum(total) / (F.sum("n") + penalty)


def _sum_residuals_by_state(
    cells: DataFrame, total: Column, penalty: float
) -> DataFrame:
    """Subtract the regularized seller means and sum the residuals per state as `left`."""
    seller_means = cells.groupBy("seller").agg(
        _regularized_mean(total, penalty).alias("seller_mean")
    )
    residual_sum = F.sum(total - col("n") * col("seller_mean")).alias("left")
    joined = skew_join(cells, seller_means, "seller")
    return joined.groupBy("state").agg(
        residual_sum, (F.sum("n") + penalty).alias("diagonal")
    )


def _solve_state_effects(
    cells: DataFrame, penalty: float, max_passes: int
) -> DataFrame:
    """Solve for state effects by conjugate gradient, preconditioned by per-state counts."""
    residual = col("residual")
    direction = col("direction")
    scaled_residual = residual / col("diagonal")

    def dot(df: DataFrame, left: Column, right: Column) -> float:
        return df.agg(F.sum(left * right)).first()[0] or 0.0

    vectors = materialize(
        _sum_residuals_by_state(cells, col("excess"), penalty)
        .withColumnRenamed("left", "residual")
        .withColumns({"effect": lit(0.0), "direction": scaled_residual})
    )
    norm_sq = initial_norm_sq = dot(vectors, residual, scaled_residual)
    passes = 0
    while norm_sq > initial_norm_sq * _TOLERANCE**2:
        if (passes := passes + 1) > max_passes:
            raise RuntimeError(
                f"The state effects did not converge in {max_passes} passes"
            )
        cell_directions = cells.join(vectors.select("state", direction), "state")
        state_sums = _sum_residuals_by_state(
            cell_directions, col("n") * direction, penalty
        ).drop("diagonal")
        vectors = materialize(vectors.join(state_sums, "state"))
        matvec = col("left") + penalty * direction
        step = norm_sq / dot(vectors, direction, matvec)
        updates = {
            "effect": col("effect") + step * direction,
            "residual": residual - step * matvec,
        }
        vectors = vectors.withColumns(updates).drop("left")
        norm_sq, prev_norm_sq = dot(vectors, residual, scaled_residual), norm_sq
        vectors = vectors.withColumn(
            "direction", scaled_residual + norm_sq / prev_norm_sq * direction
        )
    return vectors.select("state", "effect")

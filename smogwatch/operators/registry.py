"""Model selection, versioning and promotion over a table of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie order between candidates of equal RMSE.
ALGORITHM_ORDER = ("linear", "random_forest", "gradient_boosting")


def algorithm_rank(col: str = "algorithm"):
    """Tie-break rank of an algorithm (linear first)."""
    expr = F.when(F.col(col) == ALGORITHM_ORDER[0], F.lit(0))
    for i, name in enumerate(ALGORITHM_ORDER[1:], start=1):
        expr = expr.when(F.col(col) == name, F.lit(i))
    return expr.otherwise(F.lit(len(ALGORITHM_ORDER)))


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Per training the finished run with the least RMSE (ties: algorithm order, run_id)."""
    started = runs.groupBy("training_id").agg(F.min("started_at").alias("trained_at"))
    cand = runs.filter((F.col("status") == "FINISHED") & F.col("rmse").isNotNull())
    winner = F.struct("model_name", "experiment", "run_id", "algorithm", "rmse", "mae")
    best = cand.groupBy("training_id").agg(
        F.min_by(winner, F.struct("rmse", algorithm_rank(), "run_id")).alias("w"))
    return (best.join(started, "training_id")
            .select("training_id", "w.model_name", "w.experiment", "w.run_id", "w.algorithm",
                    "w.rmse", "w.mae", "trained_at"))


def register_model_versions(best: DataFrame) -> DataFrame:
    """Number each model name's winners 1, 2, ... by (trained_at, training_id)."""
    w = Window.partitionBy("model_name").orderBy("trained_at", "training_id")
    return best.select("model_name", F.row_number().over(w).cast("int").alias("model_version"),
                       "training_id", "run_id", "algorithm", "rmse", "mae", "trained_at",
                       "experiment")


def promote_alias(versions: DataFrame) -> DataFrame:
    """Which versions took the production alias, and which holds it now.

    A version is promoted when no version holds production yet or its RMSE is
    strictly below the holder's. The holder before version v is therefore the
    earliest version with the least RMSE among versions 1..v-1, which a
    running minimum over (rmse, version) gives without a sequential loop.
    """
    key = F.struct("rmse", "model_version")
    w_before = (Window.partitionBy("model_name").orderBy("model_version")
                .rowsBetween(Window.unboundedPreceding, -1))
    w_all = Window.partitionBy("model_name")
    out = (versions
           .withColumn("_inc", F.min(key).over(w_before))
           .withColumn("_holder", F.min(key).over(w_all)))
    promoted = F.col("_inc").isNull() | (F.col("rmse") < F.col("_inc.rmse"))
    is_prod = F.col("model_version") == F.col("_holder.model_version")
    return out.select("model_name", "model_version", "rmse",
                      F.col("_inc.model_version").alias("incumbent_version"),
                      promoted.alias("promoted"), is_prod.alias("is_production"),
                      F.when(is_prod, F.lit("Production")).otherwise(F.lit("Archived")).alias("stage"))


def registry_rows(versions: DataFrame, promotion: DataFrame,
                  experiment: str = "next_hour") -> DataFrame:
    """Rows of the served registry: one per version of ``experiment``, only the
    production version active."""
    served = versions.filter(F.col("experiment") == experiment)
    flags = promotion.select("model_name", "model_version", F.col("is_production").alias("is_active"))
    return (served.join(flags, ["model_name", "model_version"])
            .select("run_id", "model_name", "model_version", "algorithm", "rmse", "mae", "is_active"))

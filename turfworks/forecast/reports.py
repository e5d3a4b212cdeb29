"""Per-player summaries of test predictions, computed from the ``linear`` and ``forest`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, desc, min_by

from turfworks.operators.groups import rank_top_n


def model_errors(predictions: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Compute each model's mean absolute error per player, and the player's row count in the feature table."""

    def mean_absolute_error(model: str) -> Column:
        return bround(avg(F.abs(col("actual") - col(model))), 2).alias(f"{model}_mae")

    history_sizes = feature_table.groupBy("player_name").agg(
        count("*").alias("history_size")
    )
    errors = predictions.groupBy("player_name").agg(
        count("*").alias("test_count"),
        mean_absolute_error("linear"),
        mean_absolute_error("forest"),
    )
    return history_sizes.join(errors, "player_name")


def compute_player_forecasts(predictions: DataFrame) -> DataFrame:
    """Compute each player's ``forecast`` as the mean random forest prediction over their test games."""
    return predictions.groupBy("player_name").agg(
        count("*").alias("test_count"),
        min_by("linear", "seq").alias("first_linear"),
        avg("forest").alias("forecast"),
    )


def top_forecasts(forecasts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` highest forecasts with a 1-based ``top_rank``."""
    order_by = [desc("forecast"), "player_name"]
    return rank_top_n(
        forecasts.select("player_name", "forecast"), order_by, n, "top_rank"
    )

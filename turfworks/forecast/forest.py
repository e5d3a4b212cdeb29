"""A single random forest model shared by all players.

MLlib is used for small tables and deep forests. It is too slow to fit a thousand trees on large tables, so
:mod:`turfworks.forecast.histograms` handles those with the same algorithm, tree count and depth.

Both implementations use memory per tree, so the forest is fitted as subforests of bounded size, which are averaged.
Subforests split the trees, not the data: every tree draws its bootstrap sample from all training rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from turfworks.forecast import histograms
from turfworks.plans.shaping import run_concurrently, spread

# Session config key: the maximum training row count for fitting a shallow forest with MLlib.
MLLIB_FOREST_ROWS = "spark.turfworks.mllibForestRows"
_DEFAULT_MLLIB_FOREST_ROWS = 100_000

_TREES_PER_SUBFOREST = 125
_ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and a seed for reproducibility. MLlib supports depths up to 30."""

    trees: int = 1000
    depth: int = 7
    seed: int = 0


def get_subforest_sizes(tree_count: int) -> list[int]:
    """Return the number of trees in each subforest."""
    subforest_count = math.ceil(tree_count / _TREES_PER_SUBFOREST)
    return [len(range(i, tree_count, subforest_count)) for i in range(subforest_count)]


def fit_predict_forest(
    feature_table: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest on the features and ``player_mean``, and return the test rows with a ``predicted`` column."""
    train_df = feature_table.filter("is_train")
    train_count, min_target, max_target = train_df.agg(
        count("*"), F.min("actual"), F.max("actual")
    ).first()
    if not train_count:
        return feature_table.limit(0).withColumn("predicted", lit(None).cast("double"))
    input_cols = [*features, "player_mean"]
    test_df = spread(feature_table.filter("is_test"))
    is_large = train_count > int(
        feature_table.sparkSession.conf.get(
            MLLIB_FOREST_ROWS, str(_DEFAULT_MLLIB_FOREST_ROWS)
        )
    )
    if is_large and 0 < settings.depth <= histograms.MAX_DEPTH:
        prediction = histograms.fit_forest(
            train_df,
            input_cols,
            get_subforest_sizes(settings.trees),
            settings.depth,
            settings.seed,
        )
        predictions_df = test_df.withColumn("vote", prediction)
    else:
        predictions_df = _fit_predict_mllib(
            train_df, train_count, test_df, input_cols, settings
        )
    # Clamping only corrects floating-point error; a mean of leaf values is always within the target's range.
    clamped_prediction = least(greatest("vote", lit(min_target)), lit(max_target))
    return predictions_df.select(
        *feature_table.columns, clamped_prediction.alias("predicted")
    )


def _fit_predict_mllib(
    train_df: DataFrame,
    train_count: int,
    test_df: DataFrame,
    input_cols: list[str],
    settings: ForestSettings,
) -> DataFrame:
    """Fit a forest with MLlib and return the test rows with its mean prediction as ``vote``."""
    spark = train_df.sparkSession
    sizes = get_subforest_sizes(settings.trees)
    partition_count = math.ceil(train_count / _ROWS_PER_PARTITION)
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    # MLlib samples by row position, so partitioning and row order must depend only on the data.
    assembled_df = assembler.transform(
        train_df.repartition(partition_count, "seq").sortWithinPartitions("seq")
    )

    def fit_subforest(index: int) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            labelCol="actual",
            predictionCol=f"grove_{index}",
            numTrees=sizes[index],
            maxDepth=settings.depth,
            featureSubsetStrategy="sqrt",
            seed=settings.seed * len(sizes) + index,
        ).fit(assembled_df)

    # Fit subforests concurrently only when a single fit would leave cores idle.
    batches = batched(
        range(len(sizes)),
        max(spark.sparkContext.defaultParallelism // partition_count, 1),
    )
    models = [
        model
        for batch in batches
        for model in run_concurrently(
            spark, *(partial(fit_subforest, i) for i in batch)
        )
    ]
    weighted_predictions = (
        col(model.getPredictionCol()) * tree_count
        for model, tree_count in zip(models, sizes, strict=True)
    )
    return (
        PipelineModel([assembler, *models])
        .transform(test_df)
        .withColumn("vote", sum(weighted_predictions) / settings.trees)
    )

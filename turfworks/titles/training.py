"""Train the sequence tagger.

The tagger is a maximum-entropy Markov model (McCallum, Freitag and Pereira, 2000): a multinomial
logistic regression of each token's label on its features and the previous label. The model is
just a table of weights, so it is saved, loaded and inspected like any other table.

The vocabulary includes every term in the training titles, and L1 regularisation selects features. Terms
stay in a table; MLlib sees only their indices. MLlib holds all weights on the driver, so models with a
large vocabulary are fitted by :mod:`turfworks.titles.sharded` instead.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from turfworks.operators.joins import broadcast_if_small, lookup_join
from turfworks.operators.ordered import with_ordered_group_columns
from turfworks.plans.scratch import materialise, materialise_and_measure
from turfworks.titles.features import FEATURE_COLUMNS
from turfworks.titles.sharded import fit_sharded
from turfworks.titles.tokens import LABELS, token_rows

WEIGHTS_SCHEMA = "kind STRING, term STRING, label STRING, weight DOUBLE"

# A term is a feature name and value, such as 'pos_tag=NNP'. Every token also has the bias term
# and, unless it is the first, a transition term for the previous label.
BIAS_TERM = "bias"
TRANSITION_PREFIX = "prev_label="

# Session config: maximum vocabulary size for MLlib, which sends the driver 24 bytes per term per iteration.
MLLIB_MAX_TERMS_KEY = "spark.turfworks.mllibTaggerTerms"
_DEFAULT_MLLIB_MAX_TERMS = 50_000

# Finite substitute for the infinite bias of a label that always or never occurs.
_SATURATED_LOGIT = 1000.0


@dataclass(frozen=True)
class TaggerSettings:
    """Training hyperparameters. The L1 and L2 penalties apply to the summed log loss of all training tokens."""

    l1: float = 0.1
    l2: float = 0.01
    max_iterations: int = 200
    tolerance: float = 1e-6


def train_tagger(
    titles: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> DataFrame:
    """Train on titles with ``features`` and ``labels`` and return a weight table with ``WEIGHTS_SCHEMA``."""
    examples, (example_count, token_count) = materialise_and_measure(
        _build_training_examples(titles), struct(count("*"), F.sum("count"))
    )
    example_terms = _explode_terms(examples)
    terms, term_count = materialise_and_measure(
        example_terms.select("term").distinct(), count("*")
    )
    if term_count > int(
        titles.sparkSession.conf.get(MLLIB_MAX_TERMS_KEY, str(_DEFAULT_MLLIB_MAX_TERMS))
    ):
        return _fit_distributed(examples, term_count, settings)
    vocabulary = broadcast_if_small(
        with_ordered_group_columns(terms, [], ["term"]).select("term", "position")
    )
    if not example_count:
        return _build_weight_table(vocabulary, np.zeros((len(LABELS), 0)))
    vectors = _to_sparse_vectors(
        lookup_join(example_terms, vocabulary, "term"), term_count
    )

    partition_count = _choose_partition_count(example_count)
    # MLlib minimises mean loss + regParam * (elasticNetParam * |w| + (1 - elasticNetParam) * w**2 / 2).
    penalty = settings.l1 + 2 * settings.l2
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="count",
        regParam=penalty / token_count,
        elasticNetParam=settings.l1 / penalty if penalty else 0.0,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
        standardization=False,
        aggregationDepth=max(math.ceil(math.log(partition_count, 32)), 2),
    )
    # Partition and sort by row hash to keep the floating-point summation order deterministic.
    row_hash = xxhash64(*vectors.columns)
    model = estimator.fit(
        vectors.repartition(partition_count, row_hash).sortWithinPartitions(row_hash)
    )
    return _build_weight_table(vocabulary, _extract_weight_matrix(model))


def feature_terms(features: Column) -> list[Column]:
    """Return a ``name=value`` term for each of a token's features. A null feature gives a null term."""
    return [
        concat(lit(f"{name}="), features[name].cast("string"))
        for name in FEATURE_COLUMNS
    ]


def _fit_distributed(
    examples: DataFrame, term_count: int, settings: TaggerSettings
) -> DataFrame:
    """Fit on the executors. As in MLlib, unseen trailing labels are not fitted and are never predicted."""
    weights = fit_sharded(examples.drop("example"), term_count, **asdict(settings))
    biases = pa.Table.from_pylist(
        [
            {"term": BIAS_TERM, "label": label, "weight": -_SATURATED_LOGIT}
            for label in LABELS
        ]
    )
    missing = examples.sparkSession.createDataFrame(biases).join(
        weights.filter("term IS NULL"), "label", "left_anti"
    )
    return _fill_missing_transitions(
        weights.fillna({"term": BIAS_TERM}).unionByName(missing)
    )


def _build_training_examples(titles: DataFrame) -> DataFrame:
    """Return the distinct combinations of features, ``prev_label`` and ``label``, with their ``count``."""
    prev_labels = transform("labels", lambda _, index: get("labels", index - 1))
    tokens = token_rows(
        titles.withColumn("previous", prev_labels),
        features="features",
        prev_label="previous",
        label="labels",
    )
    label_index = array_position(lit(LABELS), col("label")) - 1
    flattened = tokens.select("features.*", "prev_label", label_index.alias("label"))
    return (
        flattened.groupBy(*flattened.columns)
        .count()
        .withColumn("example", monotonically_increasing_id())
    )


def _explode_terms(examples: DataFrame) -> DataFrame:
    terms = array(
        concat(lit(TRANSITION_PREFIX), "prev_label"),
        *feature_terms(struct(*FEATURE_COLUMNS)),
    )
    return examples.select(
        "example", "label", "count", explode(terms).alias("term")
    ).dropna(subset="term")


def _to_sparse_vectors(example_terms: DataFrame, term_count: int) -> DataFrame:
    """Encode each example's terms as a sparse vector by writing MLlib's struct and reading it as ``VectorUDT``."""
    vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(term_count).cast("int").alias("size"),
        sort_array(collect_list(col("position").cast("int"))).alias("indices"),
        array_repeat(lit(1.0), count("*").cast("int")).alias("values"),
    )
    vectors = (
        example_terms.groupBy("example", "label", "count")
        .agg(vector.alias("features"))
        .drop("example")
    )
    return materialise(
        vectors, StructType(vectors.schema.fields[:-1]).add("features", VectorUDT())
    )


def _choose_partition_count(example_count: int) -> int:
    """Use small partitions to occupy up to eight cores, then larger ones, since each sends a full gradient."""
    return max(
        min(math.ceil(example_count / 25_000), 8), math.ceil(example_count / 500_000)
    )


def _extract_weight_matrix(model: LogisticRegressionModel) -> np.ndarray:
    """Return the label-by-term weight matrix, with the bias in column 0.

    MLlib omits unseen trailing labels; they get a large negative bias so they are never predicted.
    """
    weights = np.zeros((len(LABELS), 1 + model.numFeatures))
    weights[:, 0] = -_SATURATED_LOGIT
    weights[: model.numClasses, 0] = model.interceptVector.toArray().clip(
        -_SATURATED_LOGIT, _SATURATED_LOGIT
    )
    weights[: model.numClasses, 1:] = model.coefficientMatrix.toArray()
    return weights


def _build_weight_table(vocabulary: DataFrame, weights: np.ndarray) -> DataFrame:
    """Convert a label-by-term matrix (bias first) to a table of non-zero feature weights and all transitions."""
    spark = vocabulary.sparkSession
    labels, columns = np.nonzero(weights)
    nonzero = {
        "position": columns - 1,
        "label": pa.array(LABELS).take(labels),
        "weight": weights[labels, columns],
    }
    joined = (
        spark.createDataFrame(pa.table(nonzero))
        .join(vocabulary, "position", "left")
        .fillna({"term": BIAS_TERM})
    )
    return _fill_missing_transitions(joined.drop("position"))


def _fill_missing_transitions(weights: DataFrame) -> DataFrame:
    """Sum the weights by term and label, add ``kind`` and fill missing transitions with zero."""
    zero_transitions = [
        {"term": TRANSITION_PREFIX + a, "label": b, "weight": 0.0}
        for a in LABELS
        for b in LABELS
    ]
    kind = when(col("term").startswith(TRANSITION_PREFIX), "transition").otherwise(
        "feature"
    )
    return (
        weights.unionByName(
            weights.sparkSession.createDataFrame(pa.Table.from_pylist(zero_transitions))
        )
        .groupBy(kind.alias("kind"), "term", "label")
        .agg(F.sum("weight").alias("weight"))
    )

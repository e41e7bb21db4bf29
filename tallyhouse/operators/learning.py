"""Helpers for training MLlib classifiers on aggregated, weighted examples."""

import math
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.operators.reshape import constant_rows, union_all
from tallyhouse.scratch import materialize

TARGET = "_target"
WEIGHT = "_weight"

_EXAMPLES_PER_TASK = 20_000
_MAX_TASKS = 4000


def aggregate_training_examples(
    df: DataFrame, features: Mapping[str, Column], target: Column
) -> DataFrame:
    """Aggregate training rows into distinct combinations of discretized features and 0/1 target, weighted by count.

    The input is scanned once, and training iterates over the much smaller aggregate. Its partitioning and sort order
    depend only on the data, so the model is independent of input partitioning. One placeholder example with null
    inputs is added per class, so that a model can be fitted on empty or single-class data.
    """
    placeholders = constant_rows(df.sparkSession, [{TARGET: 0}, {TARGET: 1}])
    examples = union_all([df.withColumn(TARGET, target.cast("int")), placeholders])
    group_cols = [*features, TARGET]
    counts = materialize(
        examples.withColumns(dict(features))
        .groupBy(*group_cols)
        .agg(F.count("*").alias(WEIGHT))
    )
    num_partitions = min(math.ceil(counts.count() / _EXAMPLES_PER_TASK), _MAX_TASKS)
    return materialize(
        counts.repartition(num_partitions, *group_cols).sortWithinPartitions(
            *group_cols
        )
    )


def with_probability(
    df: DataFrame, model: PipelineModel, features: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Add the predicted probability of class 1 as ``output_col``."""
    predictions = model.transform(df.withColumns(dict(features)))
    return predictions.select(
        *map(column, df.columns), vector_to_array("probability")[1].alias(output_col)
    )

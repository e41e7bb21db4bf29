"""Decision tree classifier for attack detection.

Attack types are combinations of port, size and speed, which a decision tree can learn and an analyst
can interpret as rules. Addresses are excluded from the features so the tree cannot memorise attackers.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.learning import (
    TARGET,
    WEIGHT,
    aggregate_training_examples,
    with_probability,
)
from tallyhouse.plans.flows.traffic import DURATION, is_attack

# Ports below this threshold identify services and keep their exact value. All other ports are bucketed.
_FIRST_BUCKETED_PORT = 10_000
_PORT_BUCKET_SIZE = 1000
_BUCKETS_PER_DOUBLING = 2
_UNKNOWN = -1


def fit_attack_model(flows: DataFrame, max_depth: int = 10) -> PipelineModel:
    """Train the classifier on all labelled flows."""
    features = _features()
    examples = aggregate_training_examples(
        flows.filter(F.col("label").isNotNull()), features, is_attack()
    )
    tree = DecisionTreeClassifier(
        labelCol=TARGET,
        weightCol=WEIGHT,
        impurity="entropy",
        maxDepth=max_depth,
        maxBins=256,
        minInstancesPerNode=10,
        seed=0,
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=list(features), outputCol="features"), tree]
    ).fit(examples)


def score_flows(flows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each flow's predicted attack probability as ``score``. Feature inputs may be null."""
    return with_probability(flows, model, _features(), "score")


def _features() -> dict[str, Column]:
    def to_log_bucket(name: str) -> Column:
        return F.floor(F.log2(F.col(name).cast("double") + 1) * _BUCKETS_PER_DOUBLING)

    port = F.col("dst_port")
    features = {
        "_protocol": F.col("protocol"),
        "_port": F.when(port < _FIRST_BUCKETED_PORT, port).otherwise(
            port - port % _PORT_BUCKET_SIZE
        ),
        "_inbound": to_log_bucket("in_bytes"),
        "_outbound": to_log_bucket("out_bytes"),
        "_packets": to_log_bucket("in_pkts"),
        "_duration": to_log_bucket(DURATION),
        "_imbalance": to_log_bucket("in_bytes") - to_log_bucket("out_bytes"),
        "_packet_size": to_log_bucket("in_bytes") - to_log_bucket("in_pkts"),
    }
    return {
        name: F.coalesce(feature, F.lit(_UNKNOWN)) for name, feature in features.items()
    }

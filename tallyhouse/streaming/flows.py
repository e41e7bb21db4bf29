"""Streaming job that monitors network flows with a detection rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dedup import dedup_keep_first
from tallyhouse.plans.flows.rule import DetectionRule, bytes_ratio, rule_precision
from tallyhouse.sources.commit_log import CommitLog
from tallyhouse.streaming.control import start

MAX_SCORE_FOLDERS = 16

_SCORE_SCHEMA = "dst_addr string, n_flows bigint, total_flagged bigint, true_attacks bigint, rule_precision double"


def start_rule_monitor(
    flows: DataFrame,
    output: str,
    checkpoint: str,
    rule: DetectionRule = DetectionRule(),
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append flagged flows to ``output/alerts``, and maintain running scores per host for :func:`read_scores`.

    The totals are kept in Spark's state store. Each batch appends only the updated hosts to ``output/scores``,
    and these updates are compacted periodically. Replays are idempotent: a replayed batch appends the same
    totals again, and they are deduplicated on read.
    """
    alerts = flows.filter(rule.matches()).withColumn("bytes_ratio", bytes_ratio())
    scores_writer = rule_precision(flows, rule, by=["dst_addr"]).writeStream.outputMode(
        "update"
    )

    def commit_scores(updated_scores: DataFrame, _batch_id: int) -> None:
        log = CommitLog(updated_scores.sparkSession, f"{output}/scores")
        previous = log.latest()
        folders = [*previous.state.get("folders", []), log.write(updated_scores)]
        if len(folders) > MAX_SCORE_FOLDERS:
            folders = [log.write(_read_current_scores(log, folders))]
        log.commit(previous, {"folders": folders})

    return [
        start(
            alerts.writeStream.format("parquet"),
            f"{checkpoint}/alerts",
            every,
            f"{output}/alerts",
        ),
        start(scores_writer.foreachBatch(commit_scores), f"{checkpoint}/scores", every),
    ]


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Return each host's current scores, taken from its row with the highest flow count."""
    log = CommitLog(spark, f"{output}/scores")
    return _read_current_scores(log, log.latest().state.get("folders", []))


def _read_current_scores(log: CommitLog, folders: list[str]) -> DataFrame:
    scores = log.read(folders, _SCORE_SCHEMA)
    return (
        dedup_keep_first(scores, ["dst_addr"], ["n_flows"], keep="last")
        if len(folders) > 1
        else scores
    )

"""Cache model replies so that each distinct request is paid for once, within a run and across runs."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from remitmill.extractors.extractor import Extractor, ReplyCutError
from remitmill.functions.json_values import is_too_large
from remitmill.operators.relational import skew_safe_join
from remitmill.sinks.increments import IncrementStore
from remitmill.sinks.run_folder import RunFolder

log = logging.getLogger(__name__)

REPLIES_SCHEMA = (
    "request_key string, content string, error string, is_final boolean, seconds double"
)
CALLS_PER_BATCH = 50_000
TRUNCATED_REPLY_ERROR = "The reply breaks off."
OVERSIZED_REPLY_ERROR = "The reply is too large to parse."
UNPARSABLE_REPLY_ERROR = "The reply can't be read."
JSON_START_PATTERN = r"^\s*[\[{]|```json\s*[\[{]"


def request_key(extractor: Extractor, occasion: str = "") -> Column:
    """Return the cache key: a SHA-256 digest of the extractor name, ``occasion`` and the ``request`` column."""
    return F.sha2(
        F.concat(F.lit(f"{extractor.name}\n{occasion}\n"), "request"), 256
    ).alias("request_key")


def _get_failure_reason(
    reply: Column, is_readable: Callable[[Column], Column]
) -> Column:
    """Return the error message for a failed or unusable reply, or null for a valid one."""
    content, error = reply["result"], reply["error"]
    return (
        F.when(error.startswith(ReplyCutError.__name__), TRUNCATED_REPLY_ERROR)
        .when(error.isNotNull(), error)
        .when(content.isNull(), "The reply is null.")
        .when(is_readable(content), None)
        .when(is_too_large(content), OVERSIZED_REPLY_ERROR)
        .when(
            content.rlike(JSON_START_PATTERN) & F.isnull(F.try_parse_json(content)),
            TRUNCATED_REPLY_ERROR,
        )
        .otherwise(UNPARSABLE_REPLY_ERROR)
    )


def split_into_batches(
    requests: DataFrame, key: str, batch_size: int, at_most: int | None = None
) -> list[DataFrame]:
    """Hash-partition requests by ``key`` into batches of about ``batch_size`` rows. Empty input yields no batches.

    Passing ``at_most``, an upper bound on the row count, skips the counting pass but may produce an empty batch.
    """
    num_buckets = math.ceil(
        (requests.count() if at_most is None else at_most) / batch_size
    )
    if num_buckets <= 1:
        return [requests] * num_buckets
    spark = requests.sparkSession
    observation = Observation()
    bucketed = requests.withColumn("lot", F.pmod(F.xxhash64(key), F.lit(num_buckets)))
    writer = (
        bucketed.repartition("lot")
        .observe(observation, F.count("*").alias("rows"))
        .write.partitionBy("lot")
    )
    path = RunFolder(spark).write("portions", writer.parquet)
    if not (row_count := observation.get["rows"]):
        return []
    stored = spark.read.schema(bucketed.schema).parquet(path)
    step = max(1, num_buckets * batch_size // row_count)
    return [
        stored.filter(F.col("lot").between(start, start + step - 1)).drop("lot")
        for start in range(0, num_buckets, step)
    ]


class ReplyCache:
    """Persistent reply cache keyed by request. Failed calls and unparsable replies are recorded and retried next time.

    Cache misses are sent in batches of about ``calls_per_portion``. Each batch is committed before the next starts, so
    an interrupted run loses at most one batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, calls_per_portion: int = CALLS_PER_BATCH
    ):
        self._store = IncrementStore(spark, root)
        self._calls_per_portion = calls_per_portion

    def answer(
        self,
        requests: DataFrame,
        extractor: Extractor,
        occasion: str = "",
        is_readable: Callable[[Column], Column] = F.isnotnull,
        time_limit: Column | float | None = None,
    ) -> DataFrame:
        """Replace the ``request`` column with its ``request_key``, the reply's ``content`` or ``error``, and ``seconds``.

        New replies are persisted before they are returned, so recomputing the result never calls the extractor.
        A cached reply keeps its original duration. A retry must pass a different ``occasion``, or it would get the
        cached reply it is meant to replace. Where the requests have a true ``can_divide`` column, truncated replies are
        cached too, since the caller will resend that text in smaller parts.
        """
        observation = Observation()
        observed = requests.select("*", request_key(extractor, occasion)).observe(
            observation, F.count("*").alias("rows")
        )
        keyed = RunFolder(self._store.spark).save("requests", observed)
        cached = self._store.read("replies", REPLIES_SCHEMA).filter("is_final")
        is_new = self._store.is_from_now_on()
        can_divide = (
            F.col("can_divide") if "can_divide" in requests.columns else F.lit(False)
        )
        misses_by_key = keyed.join(cached, "request_key", "left_anti").groupBy(
            "request_key"
        )
        distinct_misses = misses_by_key.agg(
            F.first("request").alias("request"),
            F.max(can_divide).alias("can_divide"),
            F.max(F.lit(time_limit).cast("double")).alias("time_limit"),
            F.count("request_key").alias("copies"),
        )
        total_count = observation.get["rows"]
        miss_count = 0
        for batch in split_into_batches(
            distinct_misses, "request_key", self._calls_per_portion, at_most=total_count
        ):
            miss_count += self._ask(batch, extractor, is_readable)
        # If every request was a cache miss, skip reading the files of earlier replies.
        is_needed = is_new if miss_count == total_count else F.col("is_final") | is_new
        stored = self._store.read("replies", REPLIES_SCHEMA).filter(is_needed)
        replies = stored.withColumn(
            "content", F.when(F.isnull("error"), F.col("content"))
        )
        return skew_safe_join(
            keyed.drop("request"),
            replies.drop("is_final", "increment"),
            ["request_key"],
        )

    def _ask(
        self,
        requests: DataFrame,
        extractor: Extractor,
        is_readable: Callable[[Column], Column],
    ) -> int:
        """Send deduplicated requests, persist their replies, and return the sum of their ``copies``."""
        # Calls are slow but their rows are small, so set the partition count explicitly rather than by data size.
        spark = self._store.spark
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        repartitioned = requests.repartition(
            extractor.tasks or num_tasks, "request_key"
        )
        answered = repartitioned.withColumn(
            "reply", extractor.answer(F.col("request"), F.col("time_limit"))
        )
        replies = answered.withColumn(
            "error", _get_failure_reason(F.col("reply"), is_readable)
        ).select(
            "request_key",
            F.col("reply.result").alias("content"),
            "error",
            (
                F.isnull("error")
                | (F.col("error") == TRUNCATED_REPLY_ERROR) & F.col("can_divide")
            ).alias("is_final"),
            "reply.seconds",
            "copies",
        )
        increment = self._store.begin()
        observation = Observation()
        sample_error = F.max(F.when(~F.col("is_final"), F.col("error"))).alias("error")
        increment.write(
            "replies",
            replies.observe(
                observation, sample_error, F.sum("copies").alias("served")
            ).drop("copies"),
        )
        increment.commit()
        if error := observation.get["error"]:
            log.warning(
                "Some calls failed; %s records them all. One error: %s",
                self._store.root,
                error,
            )
        return observation.get["served"] or 0

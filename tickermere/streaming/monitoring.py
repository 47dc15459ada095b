"""Streaming jobs that monitor a topic: health metrics, hot keys, and recovery of rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tickermere.datasets import Dataset, required_fields
from tickermere.functions.sql_text import quoted
from tickermere.functions.times import HOUR, parse_time, seconds_between, utc_hour
from tickermere.operators.columns import SALT_COL, with_salt
from tickermere.operators.joins import semi_join
from tickermere.operators.latest import first_per_key, last_per_key
from tickermere.operators.messages import conform_to_schema, decode_json, cast_members
from tickermere.operators.ordered import as_of_join
from tickermere.operators.validation import STRICT, is_valid
from tickermere.session import settings
from tickermere.sources.state import WRITE_NO_COLUMN, DailyStore, MergeOnReadStore
from tickermere.streaming.job import StreamJob

RECOVERY_WINDOW_SECONDS = 24 * HOUR

# This many counters keeps the error of each estimated count below 0.1% of the total message count.
MAX_TRACKED_KEYS = 3000
HOT_KEY_SHARE_THRESHOLD = 0.0075

_HEALTH_KEY = ("partition_no", "hour_start")


class TopicHealthMonitor(StreamJob):
    """Tracks message volume, invalid message counts and delay per partition and hour.

    Running totals are kept in Spark's state store, which grows by a row per partition and hour and needs no watermark.
    ``state_stores`` sets a new checkpoint's state store count (default: session shuffle partitions); a few are enough.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dataset: Dataset,
        state_stores: int | None = None,
    ):
        super().__init__(spark, folder)
        self.dataset = dataset
        self.state_stores = state_stores
        schema = """partition_no int, hour_start timestamp, messages bigint, payload_bytes bigint,
            malformed bigint, invalid bigint, max_delay_seconds bigint"""
        self.figures = DailyStore(
            spark,
            f"{folder}/figures",
            schema,
            "hour_start",
            lambda df: last_per_key(df, _HEALTH_KEY, [WRITE_NO_COLUMN]),
        )
        self.stores = [self.figures]

    def prepare(self, messages: DataFrame) -> DataFrame:
        schema = self.dataset.schema
        time_field = self.dataset.time_field
        scraped_at = parse_time(f"members.{quoted(time_field)}")
        return (
            decode_json(messages, required_fields(schema, time_field), exact=False)
            .groupBy("partition_no", F.expr(f"{utc_hour('received_at')} AS hour_start"))
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("sum(coalesce(octet_length(payload), 0)) AS payload_bytes"),
                F.expr("count_if(members IS NULL) AS malformed"),
                F.expr(
                    f"count_if(members IS NOT NULL AND NOT {is_valid(schema)}) AS invalid"
                ),
                F.expr(
                    f"max(unix_seconds(received_at) - unix_seconds({scraped_at})) AS max_delay_seconds"
                ),
            )
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        # A query opens one state store per shuffle partition and reads the partition count from the session at startup.
        conf_overrides = (
            {"spark.sql.shuffle.partitions": str(self.state_stores)}
            if self.state_stores
            else {}
        )
        with settings(self.spark, conf_overrides):
            return super().start(messages, every)

    def process(self, batch: DataFrame, batch_label: str) -> None:
        # Force evaluation: the state store commits only if the batch is computed, which a retried write would skip.
        batch.count()
        self.figures.add(batch, batch_label)

    def result(self) -> DataFrame:
        return self.figures.read()


def _combine_sketches(summaries: DataFrame) -> DataFrame:
    """Merge sketches into one. Grouping by a literal yields no rows on empty input, where a global aggregate fails."""
    sketch = F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}) AS sketch")
    return summaries.groupBy(F.lit("all")).agg(
        sketch, F.expr("sum(messages) AS messages")
    )


class HotKeyTracker(StreamJob):
    """Tracks the most frequent values of a string field in a topic, using a fixed-size frequent-items sketch.

    Values found in more than 1% of messages are always reported; values below 0.5% never are.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        super().__init__(spark, folder)
        self.key = key
        sketch_type = spark.sql("SELECT approx_top_k_accumulate('')").schema[0].dataType
        self.summary = MergeOnReadStore(
            spark,
            f"{folder}/summary",
            f"sketch {sketch_type.simpleString()}, messages bigint",
            _combine_sketches,
        )
        self.stores = [self.summary]

    def prepare(self, messages: DataFrame) -> DataFrame:
        return conform_to_schema(
            messages, StructType([StructField(self.key, StringType())])
        ).dropna()

    def process(self, batch: DataFrame, batch_label: str) -> None:
        salted_groups = with_salt(batch).groupBy(SALT_COL)
        sketch = F.expr(
            f"approx_top_k_accumulate({quoted(self.key)}, {MAX_TRACKED_KEYS}) AS sketch"
        )
        self.summary.add(
            _combine_sketches(
                salted_groups.agg(sketch, F.expr("count(*) AS messages"))
            ),
            batch_label,
        )

    def result(self) -> DataFrame:
        top_k_expr = f"inline(approx_top_k_estimate(sketch, {round(2 / HOT_KEY_SHARE_THRESHOLD)}))"
        return (
            self.summary.read()
            .selectExpr(
                f"{top_k_expr} AS ({quoted(self.key)}, estimated_messages)",
                "messages AS total_messages",
            )
            .where(f"estimated_messages >= {HOT_KEY_SHARE_THRESHOLD} * total_messages")
        )


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    flagged = matches.selectExpr("*", "message_id IS NULL AS _unmatched")
    return first_per_key(
        flagged, ["fallback_id"], ["_unmatched", "received_at", "message_id"]
    )


class RejectRecovery(StreamJob):
    """Matches each rejected message to the next valid message with the same key within ``RECOVERY_WINDOW_SECONDS``.

    A stream-stream join would pair every reject of a hot key with all of its messages that day, and the watermark
    would drop rows from the slower stream. Instead, each micro-batch runs an as-of join over its own rows and the
    stored rows that may fall within the recovery window.
    """

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset):
        super().__init__(spark, folder)
        self.dataset = dataset
        self.key = quoted(dataset.key)
        key_ddl = f"{self.key} {dataset.schema[dataset.key].dataType.simpleString()}"
        arrival_ddl = "message_id bigint, received_at timestamp"
        self.arrivals = DailyStore(
            spark, f"{folder}/arrivals", f"{key_ddl}, {arrival_ddl}", "received_at"
        )
        schema = f"fallback_id bigint, {key_ddl}, rejected_at timestamp, {arrival_ddl}"
        self.matches = DailyStore(
            spark, f"{folder}/matches", schema, "rejected_at", _get_earliest_matches
        )
        self.stores = [self.arrivals, self.matches]

    @staticmethod
    def both(rejects: DataFrame, messages: DataFrame) -> DataFrame:
        """Union the reject and message streams to form the job's input."""
        return rejects.unionByName(messages, allowMissingColumns=True)

    def prepare(self, messages: DataFrame) -> DataFrame:
        schema = self.dataset.schema
        key = self.dataset.key
        decoded = decode_json(messages, required_fields(schema, key))
        rejected_or_valid = decoded.where(
            f"fallback_id IS NOT NULL OR {is_valid(schema, STRICT.rules)}"
        )
        passthrough_cols = ["fallback_id", "rejected_at", "message_id", "received_at"]
        return cast_members(
            rejected_or_valid, StructType([schema[key]]), passthrough_cols
        ).where(f"{self.key} IS NOT NULL")

    def process(self, batch: DataFrame, batch_label: str) -> None:
        arrivals = batch.where("fallback_id IS NULL").select(
            self.key, "message_id", "received_at"
        )
        rejects = batch.where("fallback_id IS NOT NULL").select(
            "fallback_id", self.key, "rejected_at"
        )
        candidates = arrivals.unionByName(
            self._stored_near(self.arrivals, rejects, "rejected_at")
        )
        stored_rejects = self._stored_near(
            self.matches, arrivals, "received_at"
        ).select(*rejects.columns)
        matched = as_of_join(
            rejects.unionByName(stored_rejects.distinct()),
            candidates.withColumnRenamed("received_at", "rejected_at"),
            self.dataset.key,
            "rejected_at",
            forward=True,
        )
        within_window = f"{seconds_between('rejected_at', 'nearest.rejected_at')} <= {RECOVERY_WINDOW_SECONDS}"
        self.matches.add(
            matched.selectExpr(
                "*",
                f"IF({within_window}, nearest.message_id, NULL) AS message_id",
                f"IF({within_window}, nearest.rejected_at, NULL) AS received_at",
            ),
            batch_label,
        )
        self.arrivals.add(arrivals, batch_label)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _stored_near(
        self, store: DailyStore, new_records: DataFrame, time_col: str
    ) -> DataFrame:
        """Read stored rows that share a key with ``new_records`` and may fall within their recovery window."""
        candidates = store.around(new_records, time_col, RECOVERY_WINDOW_SECONDS)
        return semi_join(candidates, new_records, [self.dataset.key])

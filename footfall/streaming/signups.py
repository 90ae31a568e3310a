"""Track the outcome of every opened sign-up form."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import MILLIS, MINUTE, floor_to
from footfall.operators import parsing
from footfall.operators.offsets import RECORD_KEYS
from footfall.plans.navigation import SIGNUP_STEPS
from footfall.sinks.tables import BatchTable
from footfall.sources.feeds import Feed
from footfall.sources.recordings import Recording
from footfall.sources.tables import ACCESS_TOPIC, RECORD_KEY_SCHEMA
from footfall.streaming.job import StreamJob, cached

FORM_PATH = SIGNUP_STEPS["reached_form"]
WELCOME_PATH = SIGNUP_STEPS["reached_welcome"]
STEP_SCHEMA = f"{RECORD_KEY_SCHEMA}, host string, millis bigint, is_form boolean"
OUTCOME_SCHEMA = f"{RECORD_KEY_SCHEMA}, host string, opened_ms bigint, finished_ms bigint, outcome string"
# Time slots per timeout period. Requests are matched per host and slot to limit skew from busy hosts.
SLOTS_PER_TIMEOUT = 6


@dataclass(kw_only=True)
class SignupOutcomes(StreamJob):
    """Write each opened form as finished or abandoned in the micro-batch that resolves it.

    A form is finished by its host's first welcome page request within ``patience_seconds``, and
    abandoned once any record is later than that timeout. Record timestamps are used, so a backlog
    is evaluated as it happened. State holds only pending forms and the welcome page requests of
    the last timeout period.
    """

    patience_seconds: int = 30 * MINUTE

    @cached_property
    def outcomes(self) -> BatchTable:
        return self.batch_table("outcomes", OUTCOME_SCHEMA)

    @cached_property
    def waiting(self) -> BatchTable:
        return self.batch_table("waiting", STEP_SCHEMA)

    def writer(self, feed: Feed) -> DataStreamWriter:
        records = feed.timed_records(self.spark)
        events = records.select(
            *RECORD_KEYS, "line", unix_millis(feed.sent_at()).alias("millis")
        )
        return events.writeStream.foreachBatch(self._decide)

    def result(self) -> DataFrame:
        pending = self.waiting.read_batches(self.outcomes.last_id()).filter("is_form")
        pending = pending.select(
            *RECORD_KEYS, "host", "millis", lit(None), lit("pending")
        )
        return self.outcomes.read().union(pending)

    def _decide(self, records: DataFrame, batch_id: int) -> None:
        line = col("line")
        millis = col("millis")
        is_form = col("is_form")
        timeout_ms = self.patience_seconds * MILLIS
        with cached(records):
            previous_watermark = lit(self.waiting.note(batch_id - 1).get("now"))
            watermark = records.agg(
                greatest(F.max(millis), previous_watermark)
            ).first()[0]
            has_signup_path = line.contains(FORM_PATH) | line.contains(WELCOME_PATH)
            steps = (
                parsing.parse_requests(records.filter(has_signup_path))
                .filter(col("path").isin(FORM_PATH, WELCOME_PATH))
                .select(
                    *RECORD_KEYS,
                    "host",
                    millis,
                    (col("path") == FORM_PATH).alias("is_form"),
                )
                .union(self.waiting.read_batches(batch_id - 1))
            )
            is_finished = is_form & col("finished_ms").isNotNull()
            is_resolved = is_finished | (millis + timeout_ms < lit(watermark))
            with cached(_with_first_welcome(steps, timeout_ms)) as matched:
                self.waiting.write(
                    batch_id, matched.filter(~is_resolved), note={"now": watermark}
                )
                outcome = when(is_finished, "finished").otherwise("abandoned")
                resolved = matched.filter(is_form & is_resolved).withColumn(
                    "outcome", outcome
                )
                self.outcomes.write(
                    batch_id, resolved.withColumnRenamed("millis", "opened_ms")
                )
        self.waiting.retire(before=batch_id - 1)
        self.announce(
            "Sign-up forms decided", self.outcomes, batch_id, "opened_ms", *RECORD_KEYS
        )


def _with_first_welcome(steps: DataFrame, timeout_ms: int) -> DataFrame:
    """Add ``finished_ms``: the host's first welcome request at most ``timeout_ms`` after each step.

    Each time slot's window partition holds its own steps, plus the first welcome request of each
    later slot within the timeout.
    """
    millis = col("millis")
    slot = col("slot")
    slot_ms = -(-timeout_ms // SLOTS_PER_TIMEOUT)
    steps = steps.withColumns(
        {"slot": floor_to(millis, slot_ms), "welcome": when(~col("is_form"), millis)}
    )
    earlier_slots = sequence(
        slot - SLOTS_PER_TIMEOUT * slot_ms, slot - slot_ms, lit(slot_ms).cast("long")
    )
    lookahead_welcomes = (
        steps.filter(~col("is_form"))
        .groupBy("host", slot)
        .agg(F.min(millis).alias("millis"))
        .withColumns({"slot": explode(earlier_slots), "welcome": millis})
    )
    first_welcome = F.min("welcome").over(
        Window.partitionBy("host", slot).orderBy(millis.desc())
    )
    return (
        steps.unionByName(lookahead_welcomes, allowMissingColumns=True)
        .withColumn(
            "finished_ms", when(first_welcome <= millis + timeout_ms, first_welcome)
        )
        .filter(col("is_form").isNotNull())
    )


def stream_signup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sign-up form opened on the access topic as finished, abandoned or pending."""
    return SignupOutcomes(spark).replay(Recording.of(data_dir, ACCESS_TOPIC), runs=2)

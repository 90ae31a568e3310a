"""Raw table definitions for one site, stored in a data directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RECORD_KEY_SCHEMA = "topic string, partition_id bigint, record_offset bigint"
TOPIC_SCHEMA = (
    f"{RECORD_KEY_SCHEMA}, arrived_at timestamp, record_key string, line string"
)
SOCKET_SCHEMA = "arrived_at timestamp, line string"
LEDGER_SCHEMA = (
    "consumer_group string, topic string, partition_id bigint, batch_id bigint, "
    "from_offset bigint, until_offset bigint"
)


@dataclass(frozen=True)
class SiteTable:
    """A raw table with an explicit schema, which avoids schema inference on read."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


ACCESS_LOG = SiteTable(
    "access_log", "line_id bigint, server_name string, file_day date, line string"
)
ACTION_LOG = SiteTable("action_log", "line_id bigint, file_day date, line string")
ACCESS_TOPIC = SiteTable("access_topic", TOPIC_SCHEMA)
ACTION_TOPIC = SiteTable("action_topic", TOPIC_SCHEMA)
ACTION_SOCKET = SiteTable("action_socket", SOCKET_SCHEMA)
OFFSET_COMMITS = SiteTable("offset_commits", LEDGER_SCHEMA)

SITE_TABLES = (
    ACCESS_LOG,
    ACTION_LOG,
    ACCESS_TOPIC,
    ACTION_TOPIC,
    ACTION_SOCKET,
    OFFSET_COMMITS,
)

"""User segmentation with k-means on each user's share of views per site section."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from footfall.folders import materialize
from footfall.functions.actions import VIEW, is_known_id
from footfall.operators import parsing
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import build_rank_order, rank_all
from footfall.sources.tables import ACTION_LOG

MAX_ATTEMPTS = 10


def build_section_profiles(views: DataFrame) -> DataFrame:
    """Return each known user's total ``views`` and a sparse ``profile`` of view shares by section.

    The profile is a (size, indices, values) struct with one dimension per section, however rare.
    """
    counts = materialize(
        views.filter(is_known_id("userid")).groupBy("userid", "plate").count()
    )
    reader_counts = counts.groupBy("plate").agg(F.count("*").alias("readers"))
    sections = materialize(
        rank_all(reader_counts, build_rank_order("readers", "plate"))
    )
    users = (
        lookup_join(counts, sections, ["plate"], weight="readers")
        .withColumn("index", col("rank") - 1)
        .groupBy("userid")
        .agg(
            F.sum("count").alias("views"),
            sort_array(collect_list(struct("index", "count"))).alias("entries"),
        )
    )
    profile = struct(
        lit(sections.count()).alias("size"),
        col("entries.index").alias("indices"),
        transform("entries.count", lambda count: count / col("views")).alias("values"),
    )
    return users.select("userid", "views", profile.alias("profile"))


def segment_users(views: DataFrame, num_segments: int = 6, seed: int = 1) -> DataFrame:
    """Assign known users a 0-based ``segment``; none is empty given enough distinct profiles."""
    users = materialize(build_section_profiles(views))
    # Many users share a profile, so cluster the distinct profiles weighted by user count.
    profiles = materialize(users.groupBy("profile").agg(F.count("*").alias("weight")))
    k = min(num_segments, profiles.count())
    if k < 2:
        return users.select("userid", "views", lit(0).alias("segment"))

    # k-means can produce an empty cluster; if so, retry with a different initialization.
    for attempt in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            weightCol="weight",
            maxIter=100,
            seed=seed + attempt,
            initSteps=2 + attempt,
        )
        model = kmeans.fit(_with_features(profiles))
        if all(model.summary.clusterSizes):
            predictions = model.transform(_with_features(users))
            return predictions.select(
                "userid", "views", col("prediction").alias("segment")
            )
    raise RuntimeError(f"found no {k} non-empty segments in {MAX_ATTEMPTS} attempts")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the action log's known users into six segments by the site sections they view."""
    actions = parsing.user_actions(ACTION_LOG.read(spark, data_dir))
    return segment_users(parsing.filter_by_behavior(actions, VIEW))


def _with_features(rows: DataFrame) -> DataFrame:
    """Add the profile as a sparse vector. Parsing JSON is the only way to avoid a Python UDF."""
    vector_json = to_json(array(col("profile").withField("type", lit(0))))
    return rows.withColumn(
        "features", from_json(vector_json, ArrayType(VectorUDT()))[0]
    )

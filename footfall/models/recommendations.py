"""Recommend popular unseen pages from each user's preferred sections.

Pages are ranked by reader count within each scope (the ``shelf`` column): one per section, plus a
site-wide fallback for users with little history. A page's score is the user's interest in the scope
times the page's share of its readers. A user's best unseen pages are therefore within the top
``k + seen`` of each ranking, which avoids a cross join of users with the whole catalog.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from footfall.folders import materialize
from footfall.functions.actions import VIEW, is_known_id
from footfall.models.holdout import holdout_start
from footfall.operators import parsing
from footfall.operators.joins import lookup_join, with_group_aggregates
from footfall.operators.ranking import build_rank_order, rank_all, top_k
from footfall.sources.tables import ACTION_LOG

# Cannot collide with a section name, because tokens never contain spaces.
SITE_WIDE_RANKING = "whole site"
# Every user's interest in the site-wide ranking, in units of pages viewed.
SITE_INTEREST = 1.0
RANKS_PER_CHUNK = 1_000


def recommend(views: DataFrame, k: int = 10) -> DataFrame:
    """For each user in ``views``, return the top ``k`` pages viewed only by other users."""
    # A page may be logged under several sections; deduplicate to one section per user and page.
    user_pages = materialize(
        views.groupBy("userid", "pageid").agg(F.min("plate").alias("plate"))
    )
    page_stats = materialize(_compute_page_stats(user_pages))
    rankings = _build_page_rankings(page_stats)

    viewed_count = col("count")
    max_rank = viewed_count + k
    chunk = col("chunk")
    lookups = (
        lookup_join(user_pages, page_stats, ["pageid"], weight="readers")
        .select("userid", _explode_ranking_scopes())
        .groupBy("userid", "shelf")
        .count()
        # Generate ranks in chunks to avoid one huge array for a user who has viewed every page.
        .withColumn(
            "chunk", explode(sequence(lit(0), max_rank - 1, lit(RANKS_PER_CHUNK)))
        )
        .withColumn(
            "place",
            explode(sequence(chunk + 1, least(chunk + RANKS_PER_CHUNK, max_rank))),
        )
    )
    interest = when(col("shelf") == SITE_WIDE_RANKING, SITE_INTEREST).otherwise(
        viewed_count
    )
    candidates = (
        lookup_join(lookups, rankings, ["shelf", "place"], weight="demand")
        .groupBy("userid", "pageid")
        .agg(F.max(interest * col("share")).alias("score"))
        .join(user_pages, ["userid", "pageid"], "left_anti")
    )
    return top_k(
        candidates, k, build_rank_order("score", "pageid"), per=["userid"]
    ).drop("score")


def _compute_page_stats(user_pages: DataFrame) -> DataFrame:
    """Compute each page's ``readers`` count and its most common section (``home``)."""
    primary_section = F.max(struct("count", "plate"))["plate"]
    section_counts = user_pages.groupBy("pageid", "plate").count()
    return section_counts.groupBy("pageid").agg(
        F.sum("count").alias("readers"), primary_section.alias("home")
    )


def _explode_ranking_scopes() -> Column:
    return explode(array("home", lit(SITE_WIDE_RANKING))).alias("shelf")


def _build_page_rankings(page_stats: DataFrame) -> DataFrame:
    """Compute each page's rank (``place``) and reader ``share``, both by section and site-wide.

    ``demand`` estimates how many users look up each rank. It peaks at the top of large rankings.
    """
    scoped_pages = page_stats.select("pageid", "readers", _explode_ranking_scopes())
    ranked = rank_all(
        scoped_pages, [asc("shelf"), *build_rank_order("readers", "pageid")]
    )
    rank_in_scope = col("rank") - col("top") + 1
    return with_group_aggregates(
        ranked, ["shelf"], top=F.min("rank"), all=F.sum("readers")
    ).select(
        "shelf",
        rank_in_scope.alias("place"),
        (col("all") / rank_in_scope).alias("demand"),
        "pageid",
        (col("readers") / col("all")).alias("share"),
    )


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen pages per user, holding out the last week of the action log."""
    log = ACTION_LOG.read(spark, data_dir)
    views = parsing.filter_by_behavior(parsing.parse_timed_actions(log), VIEW)
    is_train = unix_seconds("event_time") < lit(holdout_start(log))
    return recommend(
        views.filter(is_known_id("userid") & is_known_id("pageid") & is_train)
    )

"""Reports on how visitors navigate the site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators import graphs, visits
from footfall.sources.tables import ACCESS_LOG

HOME_PATH = "/portal/index.jsp"
SIGNUP_STEPS = {
    "reached_home": HOME_PATH,
    "reached_form": "/account/signup.jsp",
    "reached_welcome": "/account/welcome.jsp",
}


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's visits, with their length, entry path and exit path."""
    return visits.visits(_load_clicks(spark, data_dir))


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of transitions from each path to the next."""
    return visits.compute_transition_shares(
        visits.extract_transitions(_load_clicks(spark, data_dir))
    )


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits that reach each funnel step: home page, signup form and registration."""
    return visits.compute_funnel(_load_clicks(spark, data_dir), SIGNUP_STEPS)


def path_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each path's PageRank over the observed transitions, as an alternative to raw hits."""
    nodes, transitions = _build_path_graph(spark, data_dir)
    edges = (
        visits.compute_transition_shares(transitions)
        .drop("moves")
        .toDF("source", "target", "share")
    )
    return graphs.page_rank(nodes, edges).toDF("path", "importance")


def path_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path's minimum observed click depth from the home page; null if unreachable."""
    nodes, transitions = _build_path_graph(spark, data_dir)
    edges = (
        transitions.select("from_path", "to_path").distinct().toDF("source", "target")
    )
    return graphs.shortest_distances(nodes, edges, HOME_PATH).toDF("path", "depth")


def _load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.stage_clicks(ACCESS_LOG.read(spark, data_dir))


def _build_path_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all paths as graph nodes, and the transitions between them excluding self-loops."""
    clicks = _load_clicks(spark, data_dir)
    transitions = visits.extract_transitions(clicks).filter(
        col("from_path") != col("to_path")
    )
    return clicks.select(col("path").alias("node")).distinct(), transitions

"""Group disciplines and editors into connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from syllabase.operators.graph import find_connected_components
from syllabase.operators.joins import lookup_join
from syllabase.plans import landed
from syllabase.scratch import materialize
from syllabase.sources.landing import Landing


def discipline_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group discipline ids linked, directly or transitively, by any code they have ever shared."""
    log_df = landed.read_log_entries(Landing(spark, source), "discipline_code")
    code = nullif("discipline_code", lit("")).alias("code")
    edges_df = log_df.select(col("id").alias("wp_id"), code).distinct()
    groups_df = find_connected_components(edges_df, "wp_id", "code", "group_id")
    group_sizes_df = groups_df.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(groups_df, group_sizes_df, "group_id").select(
        "wp_id", "group_id", "group_size"
    )


def editor_teams(spark: SparkSession, source: str) -> DataFrame:
    """Group editors who are connected through jointly edited disciplines."""
    edges_df = materialize(landed.read_current_editor_pairs(Landing(spark, source)))
    teams_df = find_connected_components(edges_df, "editor_id", "wp_id", "team_id")
    # All editors of a discipline are in the same team, so count it under just one of them.
    representatives_df = edges_df.groupBy("wp_id").agg(
        F.min("editor_id").alias("editor_id")
    )
    editor_counts_df = teams_df.join(
        representatives_df.groupBy("editor_id").count(), "editor_id", "left"
    )
    team_sizes_df = editor_counts_df.groupBy("team_id").agg(
        count("*").alias("team_editors"), F.sum("count").alias("team_disciplines")
    )
    return lookup_join(teams_df, team_sizes_df, "team_id").select(
        "editor_id", *team_sizes_df.columns
    )

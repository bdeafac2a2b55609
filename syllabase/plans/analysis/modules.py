"""Flatten and aggregate the module tree in each plan export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    posexplode,
    sequence,
    try_variant_get,
    when,
    zeroifnull,
)

from syllabase.functions import payload
from syllabase.operators.keyed import union_by_name
from syllabase.plans import landed
from syllabase.scratch import materialize
from syllabase.sources.feeds import PLAN_EXPORT_SCHEMA, PLAN_FILES, PLAN_MODULE_SCHEMA
from syllabase.sources.landing import Landing
from syllabase.sources.plan_files import select_exports, explode_exports

# Tree levels expanded between materializations. Deeper trees take additional passes.
LEVELS_PER_PASS = 5

_PLAN_KEY = ["file_name", "position"]


def flatten_modules(exports_df: DataFrame) -> DataFrame:
    """Return one row per module at any depth, with its positional `path`, name and own totals."""
    parents_df = exports_df.select(
        *_PLAN_KEY,
        array().cast("array<int>").alias("path"),
        col("disciplines_blocks").alias("children"),
    )
    pass_dfs = []
    while True:
        modules_df = parents_df.withColumn("module", lit(None))
        start_depth = len(pass_dfs) * LEVELS_PER_PASS
        for _ in range(LEVELS_PER_PASS):
            modules_df = _expand_children(modules_df)
        pass_dfs.append(
            materialize(
                _summarise_modules(modules_df.filter(array_size("path") > start_depth))
            )
        )
        parents_df = (
            pass_dfs[-1].filter(array_size("children") > 0).select(parents_df.columns)
        )
        if parents_df.isEmpty():
            return union_by_name(pass_dfs).drop("children")


def plan_module_credits(spark: SparkSession, source: str) -> DataFrame:
    """Roll up discipline counts and credits over each module's subtree, for every listed plan."""
    landing = Landing(spark, source)
    blocks_schema = payload.prune_schema(PLAN_EXPORT_SCHEMA, ["disciplines_blocks"])
    exports_df = select_exports(
        landing.read(PLAN_FILES),
        landed.read_listed_external_ids(landing),
        blocks_schema,
    )
    modules_df = flatten_modules(explode_exports(exports_df))

    # A module's totals count towards itself and each of its ancestors.
    contributions_df = modules_df.withColumn(
        "depth", explode(sequence(lit(1), array_size("path")))
    )
    contributions_df = contributions_df.withColumns(
        {
            "path": concat_ws(".", F.slice("path", 1, "depth").cast("array<string>")),
            "is_own": col("depth") == array_size("path"),
        }
    )
    return contributions_df.groupBy(*_PLAN_KEY, "path", "depth").agg(
        F.max(when(col("is_own"), col("name"))).alias("module_name"),
        F.sum("disciplines").alias("disciplines"),
        F.sum(when(col("is_own"), col("credits"))).alias("own_credits"),
        F.sum("credits").alias("credits"),
    )


def _expand_children(modules_df: DataFrame) -> DataFrame:
    """Expand one tree level: keep each row with `children` set to null and add a row per child."""
    parent_and_children = concat(array(lit(None)), coalesce("children", array()))
    exploded_nodes = posexplode(parent_and_children).alias("at", "child")
    is_parent = col("at") == 0
    child = col("child")
    child_path = array_append("path", col("at"))
    return modules_df.select(*_PLAN_KEY, "path", "module", exploded_nodes).select(
        *_PLAN_KEY,
        when(is_parent, col("path")).otherwise(child_path).alias("path"),
        when(is_parent, col("module")).otherwise(child).alias("module"),
        try_variant_get(child, "$.modules", "array<variant>").alias("children"),
    )


def _summarise_modules(modules_df: DataFrame) -> DataFrame:
    decoded_df = modules_df.withColumn(
        "module", payload.decode(col("module"), PLAN_MODULE_SCHEMA)
    )
    discipline_credits = col("module.disciplines.credits")
    total_credits = aggregate(
        discipline_credits, lit(0).cast("bigint"), lambda acc, x: acc + zeroifnull(x)
    )
    return decoded_df.select(
        *_PLAN_KEY,
        "path",
        "children",
        "module.name",
        zeroifnull(array_size(discipline_credits)).alias("disciplines"),
        zeroifnull(total_credits).alias("credits"),
    )

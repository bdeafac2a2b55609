"""Plan exports: one JSON file per external plan id, named `ID_old.json` or `ID.json`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    posexplode,
    replace,
    sha2,
    substring_index,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from syllabase.functions import payload

PREFERRED_SUFFIX = "_old.json"
FALLBACK_SUFFIX = ".json"


def read_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one row with its `file_name` and full `body`.

    Spark lists zero-byte files but does not scan them. An empty export must still take precedence
    over its fallback, so file names come from the file listing.
    """
    text_df = spark.read.text(folder, wholetext=True)
    uris_df = spark.createDataFrame(
        [(uri,) for uri in text_df.inputFiles()], "uri string"
    )
    contents_df = text_df.select(
        col("_metadata.file_path").alias("uri"), col("value").alias("body")
    )
    # Both sides identify files by URI, where "+" is literal; escape it before URL decoding.
    escaped_name = replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
    file_name = url_decode(escaped_name).alias("file_name")
    files_df = uris_df.select(file_name).join(
        contents_df.select(file_name, "body"), "file_name", "left"
    )
    return files_df.fillna("", "body")


def parse_exports(files_df: DataFrame, element_schema: StructType) -> DataFrame:
    """Return each file's name and parsed `result` array, which is null for unreadable files."""
    return files_df.select("file_name", _parse_export_body(element_schema)).select(
        "file_name", "document.result"
    )


def select_exports(
    files_df: DataFrame, listed_df: DataFrame, element_schema: StructType
) -> DataFrame:
    """Select and parse the export for each distinct `external_id` in `listed_df`.

    The old export takes precedence whenever it exists, with no fallback if it is unreadable. Files
    are selected by name only, and only selected files are parsed. Returns `external_id`,
    `file_name`, the body's SHA-256 `digest`, the `result` array and a `reason`, which is
    'no_file', 'too_deep' or 'unreadable' when there is no result.
    """
    external_ids_df = listed_df.select("external_id").distinct()
    stem = col("external_id").cast("string")
    is_preferred = concat(stem, lit(PREFERRED_SUFFIX)) == col("file_name")
    selected_df = external_ids_df.join(
        files_df.select("file_name"), is_preferred, "left"
    ).withColumn("file_name", coalesce("file_name", concat(stem, lit(FALLBACK_SUFFIX))))
    bodies_df = selected_df.join(
        files_df.withColumn("found", col("file_name")), "file_name", "left"
    )
    parsed_df = bodies_df.select("*", _parse_export_body(element_schema))
    parse_error = when(payload.exceeds_max_depth(col("body")), "too_deep").otherwise(
        "unreadable"
    )
    reason = when(isnull("found"), "no_file").when(
        isnull("document.result"), parse_error
    )
    return parsed_df.select(
        "external_id",
        col("found").alias("file_name"),
        unhex(sha2("body", 256)).alias("digest"),
        "document.result",
        reason.alias("reason"),
    )


def explode_exports(exports_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each export's `result` array into one row per element, with a 1-based `position`."""
    parent_cols = exports_df.drop("result", "reason", "digest").columns + list(
        extra_cols
    )
    exploded_df = exports_df.select(
        *parent_cols, posexplode("result").alias("at", "element")
    )
    return exploded_df.select(
        *parent_cols, (col("at") + 1).alias("position"), "element.*"
    )


def _parse_export_body(element_schema: StructType) -> Column:
    return payload.parse(
        "body", payload.object_schema(result=ArrayType(element_schema))
    )

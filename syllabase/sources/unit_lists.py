"""Readers for unit lists: the disciplines each department owns and their editors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    count,
    explode_outer,
    inline,
    isnotnull,
    regexp_extract,
    url_decode,
)
from pyspark.sql.types import ArrayType, StructType

from syllabase.functions import payload
from syllabase.functions.payload import BIGINT, TEXT
from syllabase.operators.keyed import union_by_name
from syllabase.scratch import materialize
from syllabase.session import apply_defaults
from syllabase.sources.feeds import LISTED_DISCIPLINE_SCHEMA

_COLUMN_RENAMES = {"id": "wp_id", "title": "wp_title"}
_UNIT_COLUMNS = ("fetched_at", "fak_id", "fak_title")


def add_discipline_columns(units_df: DataFrame, *field_paths: str) -> DataFrame:
    """Add `wp_id`, `wp_title`, `discipline_code` and `editors` from each row's `wp_list`.

    If field paths such as "editors.id" are given, only the id and those fields are parsed.
    """
    parsed_df = units_df.select(
        "*", payload.parse("wp_list", _prune_discipline_schema(field_paths))
    )
    return parsed_df.select(*units_df.columns, "document.*").withColumnsRenamed(
        _COLUMN_RENAMES
    )


def read_unit_lists(spark: SparkSession, folder: str, *field_paths: str) -> DataFrame:
    """Read raw unit list files into one row per unit and discipline.

    Each file holds one top-level JSON array of units and is stored in `<folder>/fetched_at=<time>/`.
    A unit may span several files. The columns match those of `add_discipline_columns`.
    """
    disciplines_df = _read_units(spark, folder, field_paths).select(
        *_UNIT_COLUMNS, inline("work_programs")
    )
    return disciplines_df.withColumnsRenamed(_COLUMN_RENAMES)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw unit list files as `unit_listings` rows, with each discipline as canonical JSON.

    A unit and title with no disciplines in any of its files yields one row with a null `wp_list`.
    """
    exploded_df = _read_units(spark, folder).select(
        *_UNIT_COLUMNS, explode_outer("work_programs").alias("wp_list")
    )
    listings_df = materialize(
        exploded_df.withColumn("wp_list", payload.to_json_column("wp_list"))
    )
    empty_units_df = (
        listings_df.groupBy(*_UNIT_COLUMNS)
        .agg(count("wp_list").alias("size"))
        .filter("size = 0")
    )
    return union_by_name(
        [listings_df.filter(isnotnull("wp_list")), empty_units_df.drop("size")]
    ).dropna(subset="fak_id")


def list_unit_disciplines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the disciplines in a folder of unit lists, each with its editor count."""
    disciplines_df = read_unit_lists(
        spark, folder, "title", "discipline_code", "editors.id"
    )
    return disciplines_df.withColumn("editor_count", array_size("editors")).drop(
        "editors"
    )


def _read_units(
    spark: SparkSession, folder: str, field_paths: tuple[str, ...] = ()
) -> DataFrame:
    disciplines_type = ArrayType(_prune_discipline_schema(field_paths))
    unit_list_schema = payload.array_schema(
        fak_id=BIGINT, fak_title=TEXT, work_programs=disciplines_type
    )
    files_df = apply_defaults(spark).read.text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    # The timestamp is URL-encoded twice: once as a partition value and again as part of a URI.
    encoded_timestamp = regexp_extract("_metadata.file_path", "/fetched_at=([^/]+)/", 1)
    fetched_at = (
        url_decode(url_decode(encoded_timestamp))
        .cast("timestamp_ntz")
        .alias("fetched_at")
    )
    parsed_df = files_df.select(fetched_at, payload.parse("value", unit_list_schema))
    return parsed_df.select("fetched_at", inline("document"))


def _prune_discipline_schema(field_paths: tuple[str, ...]) -> StructType:
    return (
        payload.prune_schema(LISTED_DISCIPLINE_SCHEMA, ["id", *field_paths])
        if field_paths
        else LISTED_DISCIPLINE_SCHEMA
    )

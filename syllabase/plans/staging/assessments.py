"""Staging of assessments (tests and exams), keeping either the latest or first record per id."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, zeroifnull

from syllabase.catalog import STG_EVALUATION_TOOLS, STG_FIRST_ASSESSMENTS
from syllabase.operators.joins import lookup_join
from syllabase.operators.merge import get_rows_to_insert
from syllabase.sources.feeds import ASSESSMENT_ORDER, ASSESSMENT_RECORDS
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Warehouse


def load_assessments(store: Warehouse, delivered: DataFrame) -> DataFrame:
    """Upsert incoming assessments and return the updated table."""
    return store.upsert_newest(STG_EVALUATION_TOOLS, delivered, ASSESSMENT_ORDER)


def stg_evaluation_tools(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Upsert assessments by id, keeping the latest record in full. All null-id records are kept."""
    incoming = Landing(spark, source).read(ASSESSMENT_RECORDS, day)
    return load_assessments(Warehouse.at(spark, warehouse), incoming)


def insert_ignore(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Insert the first record of each new assessment, leaving existing rows unchanged.

    Returns the stored records, with `ignored` counting the other landed records for the same id.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    table = STG_FIRST_ASSESSMENTS
    incoming = landing.read(ASSESSMENT_RECORDS, day)
    store.append(
        table,
        get_rows_to_insert(store.read(table), incoming, table.key, ASSESSMENT_ORDER),
    )

    ignored_count = (count_distinct("record_id") - 1).alias("ignored")
    ignored_by_id = landing.read(ASSESSMENT_RECORDS).groupBy("id").agg(ignored_count)
    return lookup_join(store.read(table), ignored_by_id, "id").select(
        "record_id",
        "id",
        "tool_name",
        "description",
        "deadline",
        "max_score",
        "wp_id",
        "fetched_at",
        zeroifnull("ignored").alias("ignored"),
    )

"""Staging jobs for full syllabi and for each plan's disciplines in an academic year."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    posexplode_outer,
    substring_index,
)

from syllabase.catalog import STG_DISCIPLINE_DETAIL, STG_DISCIPLINES_BY_YEAR
from syllabase.functions import payload
from syllabase.functions.rules import ACADEMIC_YEAR, LAST_FINISHED_INTAKE
from syllabase.functions.time import load_date
from syllabase.operators.history import with_validity_intervals
from syllabase.operators.joins import semi_join
from syllabase.operators.keyed import get_latest_records, least
from syllabase.operators.merge import get_rows_to_upsert
from syllabase.plans import landed
from syllabase.plans.staging.holding import listed_records
from syllabase.plans.staging.quarantine import accepted_records
from syllabase.scratch import materialize
from syllabase.sources.feeds import (
    DISCIPLINE_RESPONSES,
    FIELDS_OF_STUDY,
    TAUGHT_DISCIPLINE_SCHEMA,
    YEAR_RESPONSES,
)
from syllabase.sources.landing import Landing
from syllabase.sources.responses import records
from syllabase.sources.warehouse import Warehouse


def load_teaching(
    store: Warehouse,
    responses: DataFrame,
    active_plans: DataFrame,
    academic_year: str = ACADEMIC_YEAR,
) -> DataFrame:
    """Append the latest response per active plan and load, superseding any older stored one.

    Responses for other plans are deferred until those plans are listed and active.
    """
    table = STG_DISCIPLINES_BY_YEAR
    feed = YEAR_RESPONSES
    with accepted_records(store, feed, responses) as valid_df:
        year_df = valid_df.filter(col("request_key").endswith(f":{academic_year}"))
        with listed_records(store, feed, year_df, active_plans, "id") as active_df:
            year_col = substring_index("request_key", ":", -1).alias("academic_year")
            merge_key = concat_ws(" ", year_col, load_date(), "id").alias("answer")
            incoming_df = active_df.select("*", load_date(), year_col, merge_key)
            existing_df = store.read(table).filter(coalesce("position", lit(1)) == 1)
            existing_df = existing_df.select("answer", *landed.RESPONSE_ORDER)
            updates_df = get_rows_to_upsert(
                existing_df, incoming_df, ["answer"], landed.RESPONSE_ORDER
            )
            new_df = semi_join(incoming_df, updates_df, "response_id").dropDuplicates(
                ["answer"]
            )
            store.append(table, _explode_taught_disciplines(new_df))
    disciplines_df = store.read(table).filter(isnotnull("position"))
    return disciplines_df.filter(col("academic_year") == academic_year)


def load_syllabi(
    store: Warehouse, responses: DataFrame, listing: DataFrame
) -> DataFrame:
    """Overwrite the syllabi with the latest load in `responses`, or keep them if there is none."""
    (latest_load_date,) = responses.agg(F.max(load_date())).first()
    if latest_load_date is None:
        return store.read(STG_DISCIPLINE_DETAIL)
    latest_load_df = responses.filter(load_date() == latest_load_date)
    listed_ids_df = landed.explode_discipline_entries(listing).select(
        col("wp_id").alias("id")
    )
    flattened_cols = {
        "unit_id": payload.decode(col("structural_unit")["id"], payload.BIGINT),
        "section_count": array_size("discipline_sections"),
        **{
            field.name: payload.to_json_column(field.name)
            for field in DISCIPLINE_RESPONSES.record
            if field.dataType in (payload.ANY_ARRAY, payload.ANY_OBJECT)
        },
    }
    with accepted_records(store, DISCIPLINE_RESPONSES, latest_load_df) as valid_df:
        syllabi_df = semi_join(
            get_latest_records(valid_df, ["id"], landed.RESPONSE_ORDER),
            listed_ids_df,
            "id",
        )
        return store.replace(
            STG_DISCIPLINE_DETAIL, syllabi_df.withColumns(flattened_cols)
        )


def stg_disciplines_by_year(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
    academic_year: str = ACADEMIC_YEAR,
    last_finished: Mapping[str, str] = LAST_FINISHED_INTAKE,
) -> DataFrame:
    """Append, for each load, the disciplines taught to each active cohort in an academic year.

    `last_finished` maps program length in years to the most recent intake that has graduated.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    plans_df = materialize(landed.read_plan_records(landing, FIELDS_OF_STUDY))
    cohorts_df = landed.read_current_descriptions(
        landing, *landed.COHORT_FIELDS, listing=plans_df
    )
    external_ids_df = landed.extract_external_ids(plans_df, "fetched_at")
    active_plans_df = landed.get_active_plans(
        external_ids_df, cohorts_df, last_finished
    )
    disciplines_df = load_teaching(
        store, landing.read(YEAR_RESPONSES, day), active_plans_df, academic_year
    )
    return disciplines_df.drop("academic_year", "answer", *landed.RESPONSE_ORDER)


def stg_discipline_detail(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the table of full syllabi with the latest load.

    Only disciplines listed in a plan are kept. Nested values remain JSON strings, as in the source.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    plans_df = landed.read_plan_records(landing, *landed.get_entry_field_paths("id"))
    return load_syllabi(store, landing.read(DISCIPLINE_RESPONSES), plans_df)


def scd2_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Build SCD Type 2 history in which each syllabus is valid until the discipline's next fetch.

    Ties on fetch time are broken by the lowest `response_id`, i.e. the first response to land.
    """
    feed = DISCIPLINE_RESPONSES.only("title", "expertise_status")
    syllabi_df = records(Landing(spark, source).read(feed), feed)
    syllabi_df = syllabi_df.drop("request_key").withColumnRenamed(
        "fetched_at", "effective_from"
    )
    versions_df = materialize(
        least(syllabi_df, ["id", "effective_from"], ["response_id"])
    )
    return with_validity_intervals(
        versions_df, "id", "effective_from", "effective_to"
    ).select(
        "id",
        "effective_from",
        "effective_to",
        "is_current",
        "title",
        "expertise_status",
    )


def _explode_taught_disciplines(df: DataFrame) -> DataFrame:
    plan_cols = df.drop("position", "work_programs").columns
    explode_expr = posexplode_outer("work_programs").alias("at", "work_programs")
    exploded_df = df.select(*plan_cols, explode_expr)
    decoded_df = exploded_df.withColumn(
        "wp", payload.decode(col("work_programs"), TAUGHT_DISCIPLINE_SCHEMA)
    )
    return decoded_df.select(
        *plan_cols,
        (col("at") + 1).alias("position"),
        col("wp.id").alias("wp_id"),
        "wp.discipline_code",
        payload.to_json_column("work_programs"),
    )

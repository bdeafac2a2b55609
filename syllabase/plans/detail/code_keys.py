"""Sequential surrogate keys for discipline codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from syllabase.catalog import DDS_CODE_KEYS
from syllabase.functions.time import load_date
from syllabase.operators.joins import anti_join
from syllabase.operators.merge import continue_numbering
from syllabase.scratch import materialize
from syllabase.sources.feeds import UNIT_LISTINGS
from syllabase.sources.landing import Landing
from syllabase.sources.unit_lists import add_discipline_columns
from syllabase.sources.warehouse import Warehouse


def assign_surrogate_keys(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Assign the next surrogate key to each new discipline code in the unit listings.

    New codes are numbered in order of first load date. Existing keys never change.
    """
    store = Warehouse.at(spark, warehouse)
    code_col = "discipline_code"
    unit_listings = (
        Landing(spark, source)
        .read(UNIT_LISTINGS, day)
        .withColumn("first_load", load_date())
    )
    first_load = F.min("first_load").alias("first_load")
    disciplines = add_discipline_columns(
        unit_listings.groupBy("wp_list").agg(first_load), code_col
    )
    codes = disciplines.filter(isnotnull(code_col)).groupBy(code_col).agg(first_load)

    existing_keys = store.read(DDS_CODE_KEYS)
    new_codes = materialize(anti_join(codes, existing_keys, code_col))
    store.append(
        DDS_CODE_KEYS,
        continue_numbering(
            existing_keys, new_codes, "code_key", ["first_load", code_col]
        ),
    )
    return store.read(DDS_CODE_KEYS)

"""Readers for the current staging rows, which are the detail layer's only input."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from syllabase import catalog
from syllabase.functions.time import load_date
from syllabase.plans import landed
from syllabase.plans.staging.histories import load_plan_details
from syllabase.scratch import materialize
from syllabase.sources.feeds import DISCIPLINE_LOG, PLAN_RESPONSES, UNIT_LISTINGS
from syllabase.sources.landing import Landing
from syllabase.sources.unit_lists import add_discipline_columns
from syllabase.sources.warehouse import Warehouse


class WarehouseStaging:
    """Reads the warehouse's staging tables. Returns all fields, whichever ones are requested."""

    def __init__(self, store: Warehouse):
        self.store = store
        self._unit_rows, self._parsing = None, Lock()

    def plans(self, *paths: str) -> DataFrame:
        return self._current(catalog.STG_WORK_PROGRAMS)

    def plan_details(self) -> DataFrame:
        return self._current(catalog.STG_PLAN_DETAIL)

    def courses(self) -> DataFrame:
        return self._current(catalog.STG_ONLINE_COURSES)

    def unit_listings(self) -> DataFrame:
        listings = self._current(catalog.STG_UNIT_DISCIPLINES).filter(
            isnotnull("wp_list")
        )
        return listings.select("fak_id", "fak_title", "wp_list")

    def unit_rows(self, *paths: str) -> DataFrame:
        """Parse the unit rows once and cache them, as several tables read them concurrently."""
        with self._parsing:
            if self._unit_rows is None:
                self._unit_rows = materialize(
                    add_discipline_columns(self.unit_listings()).drop("wp_list")
                )
            return self._unit_rows

    def unit_loads(self) -> DataFrame:
        ledger = self.store.read(catalog.STG_UNIT_DISCIPLINES.ledger)
        return ledger.select(col("valid_from").cast("date").alias("load_date"))

    def descriptions(self, *fields: str) -> DataFrame:
        return self.store.read_built(catalog.STG_PLAN_DESCRIPTION)

    def markup(self) -> DataFrame:
        return self.store.read_built(catalog.STG_MARKUP)

    def log(self) -> DataFrame:
        return self.store.read_built(catalog.STG_DISCIPLINE_LOG)

    def _current(self, table: catalog.VersionedTable) -> DataFrame:
        return self.store.read_built(table.history).filter("is_current")


class LandingStaging:
    """Reads the equivalent rows from a landing folder, parsing only the requested fields."""

    def __init__(self, store: Warehouse, landing: Landing):
        self.store = store
        self._landing = landing

    def plans(self, *paths: str) -> DataFrame:
        return landed.read_current_plans(self._landing, *paths)

    def plan_details(self) -> DataFrame:
        """Stage the plan details and return the current rows; `valid_from` requires the history."""
        responses = self._landing.read(PLAN_RESPONSES)
        listing = landed.read_plan_records(self._landing)
        return load_plan_details(self.store, responses, listing).filter("is_current")

    def courses(self) -> DataFrame:
        return landed.read_current_courses(self._landing)

    def unit_listings(self) -> DataFrame:
        return landed.read_current_unit_listings(self._landing)

    def unit_rows(self, *paths: str) -> DataFrame:
        return landed.current_unit_rows(self._landing, *paths)

    def unit_loads(self) -> DataFrame:
        return self._landing.read(UNIT_LISTINGS).select(load_date())

    def descriptions(self, *fields: str) -> DataFrame:
        return landed.read_current_descriptions(self._landing, *fields)

    def markup(self) -> DataFrame:
        return landed.current_markup(self._landing)

    def log(self) -> DataFrame:
        return self._landing.read(DISCIPLINE_LOG)


Staging = WarehouseStaging | LandingStaging


def open_staging(
    spark: SparkSession, source: str | None, warehouse: str | None
) -> Staging:
    """Return a reader for the landing folder if `source` is given, else for the staging tables."""
    store = Warehouse.at(spark, warehouse)
    return (
        LandingStaging(store, Landing(spark, source))
        if source
        else WarehouseStaging(store)
    )

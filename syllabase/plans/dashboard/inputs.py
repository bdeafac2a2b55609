"""Dashboard input tables, read from the warehouse or derived from the landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from syllabase import catalog
from syllabase.plans import landed
from syllabase.plans.detail import dimensions, entities
from syllabase.plans.marts.tables import build_discipline_mart, build_editor_mart
from syllabase.scratch import materialize, materialize_all
from syllabase.session import run_concurrently
from syllabase.sources.feeds import DISCIPLINE_LOG, FIELDS_OF_STUDY
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RequiredFields:
    """Fields to parse when a report reads from the landing zone.

    Attributes:
        entries: Fields of the plans' discipline entries.
        unit_rows: Fields of the unit rows.
        old_plans: Whether the report filters markup or descriptions by historical plan listings.
    """

    entries: tuple[str, ...] = ()
    unit_rows: tuple[str, ...] = ()
    old_plans: bool = False


class StoredInputs:
    """Dashboard inputs read from the warehouse tables written by the last run."""

    def __init__(self, store: Warehouse):
        self._read = store.read_built

    def plans(self) -> DataFrame:
        return self._read(catalog.CDM_PLANS)

    def plan_links(self) -> DataFrame:
        return self._read(catalog.DDS_DISCIPLINE_PLANS)

    def entries(self) -> DataFrame:
        history = self._read(catalog.STG_WORK_PROGRAMS.history)
        return landed.explode_discipline_entries(history.filter("is_current"))

    def discipline_units(self) -> DataFrame:
        disciplines_with_id = self._read(catalog.CDM_DISCIPLINES).filter(
            isnotnull("wp_id")
        )
        return disciplines_with_id.select("wp_id", "unit_id", "unit_title")

    def discipline_editors(self) -> DataFrame:
        return self._read(catalog.CDM_DISCIPLINE_EDITORS)

    def editor_links(self) -> DataFrame:
        return self._read(catalog.DDS_DISCIPLINE_EDITORS)

    def faculties(self) -> DataFrame:
        return self._read(catalog.STG_PLAN_DESCRIPTION)

    def markup(self) -> DataFrame:
        return self._read(catalog.DDS_MARKUP)

    def log(self) -> DataFrame:
        return self._read(catalog.STG_DISCIPLINE_LOG)


class LandedInputs:
    """Dashboard inputs derived from the landing zone.

    Several tables depend on the plan listing and the unit rows, so each is parsed once, up front.
    """

    def __init__(self, landing: Landing, required_fields: RequiredFields):
        self._landing = landing
        self._listing = self._plans = self._unit_rows = None

        def parse_plans() -> None:
            if required_fields.entries:
                field_paths = FIELDS_OF_STUDY, *landed.get_entry_field_paths(
                    *required_fields.entries
                )
                listing = landed.read_plan_records(landing, *field_paths)
                self._listing = (
                    materialize(listing) if required_fields.old_plans else listing
                )
                self._plans = materialize(landed.get_latest_plans(self._listing))

        def parse_unit_rows() -> None:
            if required_fields.unit_rows:
                self._unit_rows = materialize(
                    landed.current_unit_rows(landing, *required_fields.unit_rows)
                )

        run_concurrently(landing.spark, parse_plans, parse_unit_rows)

    def plans(self) -> DataFrame:
        return entities.plan_rows(
            landed.read_current_plan_details(self._landing, self._plans)
        )

    def plan_links(self) -> DataFrame:
        return entities.plan_links(self._plans)

    def entries(self) -> DataFrame:
        return landed.explode_discipline_entries(self._plans)

    def discipline_units(self) -> DataFrame:
        # Titles and states do not affect ownership, so skip parsing and joining them.
        null_string = lit(None).cast("string")
        variants, listings = materialize_all(
            self.entries()
            .select("wp_id", "discipline_code")
            .dropna(subset="wp_id")
            .distinct(),
            entities.get_owner_listings(
                self._unit_rows.withColumn("wp_title", null_string)
            ).distinct(),
        )
        disciplines = entities.join_owners(variants, listings).withColumn(
            "state_name", null_string
        )
        mart = build_discipline_mart(
            disciplines, dimensions.get_unit_titles(self._unit_rows)
        )
        return mart.select("wp_id", "unit_id", "unit_title")

    def discipline_editors(self) -> DataFrame:
        return build_editor_mart(
            self.editor_links(), dimensions.deduplicate_editors(self._unit_rows)
        )

    def editor_links(self) -> DataFrame:
        return landed.editor_links(self._unit_rows)

    def faculties(self) -> DataFrame:
        return landed.read_current_descriptions(
            self._landing, "faculty_name", listing=self._listing
        )

    def markup(self) -> DataFrame:
        fields = "discipline_code", *landed.SKILL_IDS
        markup = landed.current_markup(self._landing, *fields, listing=self._listing)
        return entities.add_skill_counts(markup)

    def log(self) -> DataFrame:
        return self._landing.read(DISCIPLINE_LOG)


Inputs = StoredInputs | LandedInputs


def open_inputs(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None,
    required_fields: RequiredFields = RequiredFields(),
) -> Inputs:
    """Return inputs backed by `warehouse` if it is given, otherwise by the landing zone."""
    if warehouse:
        return StoredInputs(Warehouse(spark, warehouse))
    return LandedInputs(Landing(spark, source), required_fields)


def get_discipline_plan_pairs(inputs: Inputs) -> DataFrame:
    """Return the distinct, non-null pairs of discipline (`wp_id`) and plan (`app_isu_id`)."""
    return (
        inputs.plan_links().withColumnRenamed("up_id", "app_isu_id").dropna().distinct()
    )

"""Table definitions for staging (`stg_`), the normalised detail layer (`dds_`) and marts (`cdm_`).

Column names follow the source system: a plan is `up`, its external id `ap_isu_id`, `app_isu_id`
or `up_id`; a discipline is `wp`; a unit is `fak`; credits are `laboriousness`.
"""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from syllabase.operators.history import VersioningSpec
from syllabase.sources import feeds
from syllabase.sources.warehouse import Table


@dataclass(frozen=True)
class VersionedTable:
    """An SCD type 2 history table, its ledger of source observations and its versioning spec."""

    history: Table
    ledger: Table
    rules: VersioningSpec


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _build_versioned_table(
    name: str, key: str, order: dict, tracked: dict, revision: dict | None = None
) -> VersionedTable:
    revision = revision or {}
    ledger_columns = {key: "bigint", **order, **revision, "digest": "binary"}
    history_columns = {
        **ledger_columns,
        "version": "int",
        **tracked,
        "is_current": "boolean",
    }
    return VersionedTable(
        Table(
            name,
            _to_ddl(history_columns),
            key=() if "group_rows" in revision else (key, "version"),
            partitioned_by=("is_current",),
            updated_by=key,
            updated_from="version",
        ),
        Table(f"{name}_sightings", _to_ddl(ledger_columns)),
        VersioningSpec(key, tuple(order), tuple(tracked), tuple(revision)),
    )


def _build_versioned_feed_table(name: str, feed: feeds.ResponseFeed) -> VersionedTable:
    order = {"valid_from": "timestamp_ntz", "response_id": "bigint", "position": "int"}
    tracked = {
        column: data_type
        for column, data_type in _column_types(feed.record).items()
        if column != "id"
    }
    return _build_versioned_table(name, "id", order, tracked)


def get_quarantine_table(feed: feeds.ResponseFeed) -> Table:
    """Return the table of a feed's rejected responses, with their bodies and rejection reasons."""
    return Table(
        f"rejected_{feed.name}", f"{feed.columns}, reason string", ("response_id",)
    )


def get_pending_table(feed: feeds.ResponseFeed) -> Table:
    """Return the table of feed records that arrived before their listing, with release dates."""
    lineage_columns = (
        "request_key string, fetched_at timestamp_ntz, response_id bigint, position int"
    )
    columns = (
        f"{_to_ddl(_column_types(feed.record))}, {lineage_columns}, released_on date"
    )
    return Table(
        f"held_{feed.name}", columns, ("response_id",), updated_by="response_id"
    )


# Staging

STG_WORK_PROGRAMS = _build_versioned_feed_table("stg_work_programs", feeds.PLAN_PAGES)
STG_PRACTICE = _build_versioned_feed_table("stg_practice", feeds.PRACTICE_PAGES)
STG_ONLINE_COURSES = _build_versioned_feed_table(
    "stg_online_courses", feeds.COURSE_PAGES
)
STG_PLAN_DETAIL = _build_versioned_feed_table("stg_plan_detail", feeds.PLAN_RESPONSES)
# Like STG_PLAN_DETAIL, but covers every plan id with a response, even if it is not in the listing.
STG_ANSWERED_PLAN_DETAIL = _build_versioned_feed_table(
    "stg_answered_plan_detail", feeds.PLAN_RESPONSES
)
STG_UNIT_DISCIPLINES = _build_versioned_table(
    "stg_unit_disciplines",
    "fak_id",
    order={"valid_from": "timestamp_ntz"},
    tracked={"fak_title": "string", "wp_list": "string"},
    revision={"group_rows": "bigint"},
)
STG_DAILY_DISCIPLINE_CHANGES = _build_versioned_table(
    "stg_daily_discipline_changes",
    "id",
    order={"load_date": "date"},
    tracked=dict.fromkeys(feeds.LOGGED_FIELDS, "string"),
    revision={
        "update_ts": "timestamp_ntz",
        "response_id": "bigint",
        "position": "int",
        "entry_position": "int",
    },
)

STG_EVALUATION_TOOLS = Table(
    "stg_evaluation_tools", feeds.ASSESSMENT_RECORDS.columns, ("id",), updated_by="id"
)
STG_FIRST_ASSESSMENTS = Table(
    "stg_first_assessments", feeds.ASSESSMENT_RECORDS.columns, ("id",)
)
STG_MARKUP = Table(
    "stg_markup",
    f"{_to_ddl(_column_types(feeds.MARKUP_RESPONSES.record))}, fetched_at timestamp_ntz, response_id bigint",
    ("id",),
    updated_by="id",
)
STG_MARKUP_MARKS = Table(
    "stg_markup_marks", "load_date date, top_code bigint", ("load_date",)
)

_FILE_LINEAGE_COLUMNS = "external_id bigint, file_name string, position int"
STG_PLAN_DESCRIPTION = Table(
    "stg_plan_description",
    f"{_FILE_LINEAGE_COLUMNS}, {_to_ddl(_column_types(feeds.PLAN_DESCRIPTION_SCHEMA))}",
    ("id",),
)
STG_PLAN_BLOCKS = Table(
    "stg_plan_blocks",
    f"{STG_PLAN_DESCRIPTION.columns}, disciplines_blocks string, block_count int, digest binary",
)
REJECTED_PLAN_FILES = Table(
    "rejected_plan_files",
    "external_id bigint, file_name string, reason string",
    ("external_id",),
)

# `answer` identifies a plan, year and load. An empty response is one row with a null `position`.
STG_DISCIPLINES_BY_YEAR = Table(
    "stg_disciplines_by_year",
    """load_date date, id bigint, position int, ap_isu_id bigint, title string, wp_id bigint,
    discipline_code string, work_programs string, academic_year string, answer string,
    fetched_at timestamp_ntz, response_id bigint""",
    ("answer", "position"),
    updated_by="answer",
)
STG_DISCIPLINE_DETAIL = Table(
    "stg_discipline_detail",
    """id bigint, discipline_code string, title string, description string, structural_unit string,
    prerequisites string, discipline_sections string, bibliographic_reference string,
    outcomes string, certification_evaluation_tools string, expertise_status string,
    unit_id bigint, section_count int""",
    ("id",),
)
# `response_id` is the plan page that a change was taken from; it is null in imported entries.
STG_DISCIPLINE_LOG = Table(
    "stg_discipline_log", f"{feeds.DISCIPLINE_LOG.columns}, response_id bigint"
)
STG_ARRIVED_UNIT_ROWS = Table("stg_arrived_unit_rows", feeds.UNIT_LISTINGS.columns)
REQUEST_QUEUES = Table(
    "request_queues",
    "feed string, request_key string",
    ("feed", "request_key"),
    ("feed",),
)

# Staging tables loaded by the nightly run.
STAGING_TABLES = (
    STG_WORK_PROGRAMS.history,
    STG_PRACTICE.history,
    STG_ONLINE_COURSES.history,
    STG_PLAN_DETAIL.history,
    STG_UNIT_DISCIPLINES.history,
    STG_EVALUATION_TOOLS,
    STG_MARKUP,
    STG_PLAN_DESCRIPTION,
    STG_PLAN_BLOCKS,
    STG_DISCIPLINES_BY_YEAR,
    STG_DISCIPLINE_DETAIL,
    STG_DISCIPLINE_LOG,
)

# Detail layer

DDS_DIRECTIONS = Table(
    "dds_directions",
    "id int, direction_id bigint, direction_code string, direction_name string",
    ("direction_code",),
)
DDS_LEVELS = Table(
    "dds_levels", "id int, training_period string, level_name string", ("level_name",)
)
DDS_STATES = Table(
    "dds_states", "id int, cop_state string, state_name string", ("state_name",)
)
DDS_EDITORS = Table(
    "dds_editors",
    """id bigint, username string, first_name string, last_name string, email string,
    isu_number string""",
    ("id",),
    updated_by="id",
)
# High-water mark: the latest load of unit rows applied to the editors table.
DDS_EDITORS_MARK = Table("dds_editors_mark", "load_date date")
DDS_UNITS = Table(
    "dds_units",
    "id bigint, unit_title string, faculty_id bigint",
    ("id",),
    updated_by="id",
)
DDS_PLANS = Table(
    "dds_plans",
    """app_isu_id bigint, on_check string, laboriousness int, year int, qualification string,
    update_ts timestamp_ntz""",
)
DDS_DISCIPLINES = Table(
    "dds_disciplines",
    """wp_id bigint, discipline_code string, wp_title string, wp_status int, state_name string,
    unit_id bigint, wp_description string, update_ts timestamp_ntz""",
)
DDS_DISCIPLINE_EDITORS = Table(
    "dds_discipline_editors", "wp_id bigint, editor_id bigint"
)
DDS_DISCIPLINE_PLANS = Table("dds_discipline_plans", "wp_id bigint, up_id bigint")
DDS_MARKUP = Table(
    "dds_markup",
    """id bigint, title string, discipline_code bigint, prerequisites string, outcomes string,
    prerequisites_cnt int, outcomes_cnt int""",
    ("id",),
    updated_by="id",
)
DDS_ONLINE_COURSES = Table(
    "dds_online_courses",
    "id bigint, title string, institution string, discipline_code int",
    ("id", "discipline_code"),
)
DDS_CODE_KEYS = Table(
    "dds_code_keys",
    "discipline_code string, code_key bigint, first_load date",
    ("discipline_code",),
)

# Tables built by the detail-layer run.
DETAIL_TABLES = (
    DDS_DIRECTIONS,
    DDS_LEVELS,
    DDS_EDITORS,
    DDS_STATES,
    DDS_UNITS,
    DDS_PLANS,
    DDS_DISCIPLINES,
    DDS_DISCIPLINE_EDITORS,
    DDS_DISCIPLINE_PLANS,
    DDS_MARKUP,
    DDS_ONLINE_COURSES,
)

# Marts

CDM_PLANS = Table(
    "cdm_plans",
    "app_isu_id bigint, on_check string, laboriousness int, year int, qualification string",
)
CDM_DISCIPLINES = Table(
    "cdm_disciplines",
    """wp_id bigint, discipline_code string, wp_title string, unit_id bigint, unit_title string,
    wp_status string""",
    ("wp_id",),
)
CDM_DISCIPLINE_EDITORS = Table(
    "cdm_discipline_editors",
    "wp_id bigint, editor_id bigint, editor_name string",
    ("wp_id", "editor_id"),
)
CDM_PLANS_INCREMENTAL = Table(
    "cdm_plans_incremental",
    f"{CDM_PLANS.columns}, load_date date, plan_id bigint, position int",
    ("load_date", "plan_id", "position"),
)

MARTS = (CDM_PLANS, CDM_DISCIPLINES, CDM_DISCIPLINE_EDITORS)

# Change log: the count delta of each distinct mart row, per load.
CDM_CHANGES = Table(
    "cdm_changes",
    f"""load_date date, table_name string, delta bigint, {CDM_PLANS.columns},
    {CDM_DISCIPLINES.columns}, editor_id bigint, editor_name string""",
)

# Tables maintained by streaming jobs

LIVE_DISCIPLINE_STATES = Table(
    "live_discipline_states",
    "id bigint, status string, is_annotated boolean, update_ts timestamp_ntz, entry_id bigint",
    ("id",),
    updated_by="id",
)
LIVE_APPROVAL_BOARD = Table(
    "live_approval_board",
    "unit_id bigint, status string, disciplines bigint, annotated bigint",
)
LIVE_RESPONSE_VERDICTS = Table(
    "live_response_verdicts",
    "feed string, hour_start timestamp_ntz, response_id bigint, reason string",
    ("feed", "response_id"),
)
LIVE_FEED_HEALTH = Table(
    "live_feed_health",
    """feed string, hour_start timestamp_ntz, responses bigint, http_failures bigint,
    bad_bodies bigint, failure_share double""",
    ("feed", "hour_start"),
)

# Models

UNIT_MODEL = Table(
    "unit_model",
    "fold int, word string, unit_id bigint, weight decimal(13,12)",
    ("fold", "word"),
)
UNIT_MODEL_ACCURACY = Table("unit_model_accuracy", "judged bigint, accuracy double")

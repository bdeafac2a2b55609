"""Source feed definitions: the landing tables and the schemas of their JSON payloads."""

from dataclasses import dataclass, replace

from pyspark.sql.types import StructField, StructType

from syllabase.functions.payload import (
    ANY_ARRAY,
    ANY_OBJECT,
    BIGINT,
    BOOLEAN,
    INT,
    TEXT,
    array_schema,
    prune_schema,
    object_schema,
)

# The two array fields of a plan: field-of-study entries and discipline entries.
FIELDS_OF_STUDY = "academic_plan_in_field_of_study"
DISCIPLINES = "wp_in_academic_plan"

# Records are ordered by fetch time, then by ingestion sequence number, then by position in the page.
DELIVERY_ORDER = ("fetched_at", "response_id", "position")
ASSESSMENT_ORDER = ("fetched_at", "record_id")
LOG_ORDER = ("update_ts", "entry_id")


@dataclass(frozen=True)
class FlatFeed:
    """A landing table with its own flat schema."""

    name: str
    columns: str


@dataclass(frozen=True)
class ResponseFeed:
    """A landing table of API responses: paginated records, or one record per request key."""

    name: str
    record: StructType
    paged: bool = False

    columns = """response_id bigint, request_key string, status_code int, body string,
        fetched_at timestamp_ntz"""

    def only(self, *paths: str) -> "ResponseFeed":
        """Return a copy of the feed with its record schema pruned to `id` and the given paths."""
        return replace(self, record=prune_schema(self.record, ["id", *paths]))


Feed = FlatFeed | ResponseFeed

PLAN_PAGES = ResponseFeed(
    "plan_pages",
    object_schema(
        id=BIGINT,
        academic_plan_in_field_of_study=array_schema(ap_isu_id=BIGINT),
        wp_in_academic_plan=array_schema(
            id=BIGINT, discipline_code=TEXT, title=TEXT, description=TEXT, status=TEXT
        ),
    ),
    paged=True,
)

PRACTICE_PAGES = ResponseFeed(
    "practice_pages", object_schema(id=BIGINT, title=TEXT, description=TEXT), paged=True
)

COURSE_PAGES = ResponseFeed(
    "course_pages",
    object_schema(
        id=BIGINT,
        title=TEXT,
        institution=object_schema(title=TEXT),
        topic_with_online_course=array_schema(
            discipline_section=object_schema(
                work_program=object_schema(discipline_code=TEXT)
            )
        ),
    ),
    paged=True,
)

PLAN_RESPONSES = ResponseFeed(
    "plan_responses",
    object_schema(
        id=BIGINT,
        ap_isu_id=BIGINT,
        on_check=TEXT,
        laboriousness=INT,
        academic_plan_in_field_of_study=array_schema(year=INT, qualification=TEXT),
    ),
)

MARKUP_RESPONSES = ResponseFeed(
    "markup_responses",
    object_schema(
        id=BIGINT,
        title=TEXT,
        discipline_code=BIGINT,
        prerequisites=array_schema(id=BIGINT, name=TEXT),
        outcomes=array_schema(id=BIGINT, name=TEXT),
    ),
)

YEAR_RESPONSES = ResponseFeed(
    "year_responses",
    object_schema(id=BIGINT, ap_isu_id=BIGINT, title=TEXT, work_programs=ANY_ARRAY),
)
TAUGHT_DISCIPLINE_SCHEMA = object_schema(id=BIGINT, discipline_code=TEXT)

DISCIPLINE_RESPONSES = ResponseFeed(
    "discipline_responses",
    object_schema(
        id=BIGINT,
        discipline_code=TEXT,
        title=TEXT,
        description=TEXT,
        structural_unit=ANY_OBJECT,
        prerequisites=ANY_ARRAY,
        discipline_sections=ANY_ARRAY,
        bibliographic_reference=ANY_ARRAY,
        outcomes=ANY_ARRAY,
        certification_evaluation_tools=ANY_ARRAY,
        expertise_status=TEXT,
    ),
)

PAGED_FEEDS = (PLAN_PAGES, PRACTICE_PAGES, COURSE_PAGES)
KEYED_FEEDS = (PLAN_RESPONSES, MARKUP_RESPONSES, YEAR_RESPONSES, DISCIPLINE_RESPONSES)
RESPONSE_FEEDS = PAGED_FEEDS + KEYED_FEEDS

PLAN_FILES = FlatFeed("plan_files", "file_name string, body string")
PLAN_DESCRIPTION_SCHEMA = object_schema(
    id=BIGINT,
    plan_type=TEXT,
    direction_id=TEXT,
    ns_id=TEXT,
    direction_code=TEXT,
    direction_name=TEXT,
    edu_program_id=TEXT,
    edu_program_name=TEXT,
    faculty_id=TEXT,
    faculty_name=TEXT,
    training_period=TEXT,
    university_partner=TEXT,
    up_country=TEXT,
    lang=TEXT,
    military_department=BOOLEAN,
    total_intensity=TEXT,
    ognp_id=TEXT,
    ognp_name=TEXT,
    selection_year=TEXT,
)
PLAN_EXPORT_SCHEMA = StructType(
    [*PLAN_DESCRIPTION_SCHEMA, StructField("disciplines_blocks", ANY_ARRAY)]
)
# Each block is a module and may nest submodules under the `modules` key, to any depth.
PLAN_MODULE_SCHEMA = object_schema(name=TEXT, disciplines=array_schema(credits=BIGINT))

UNIT_LISTINGS = FlatFeed(
    "unit_listings",
    "fak_id bigint, fak_title string, wp_list string, fetched_at timestamp_ntz",
)
EDITOR_FIELDS = ("username", "first_name", "last_name", "email", "isu_number")
LISTED_DISCIPLINE_SCHEMA = object_schema(
    id=BIGINT,
    title=TEXT,
    discipline_code=TEXT,
    editors=array_schema(id=BIGINT, **dict.fromkeys(EDITOR_FIELDS, TEXT)),
)

ASSESSMENT_RECORDS = FlatFeed(
    "assessment_records",
    """record_id bigint, id bigint, tool_type string, tool_name string, description string,
    check_point boolean, deadline int, semester int, min_score decimal(38,10),
    max_score decimal(38,10), descipline_sections string, evaluation_criteria string,
    wp_id bigint, fetched_at timestamp_ntz""",
)

DISCIPLINE_LOG = FlatFeed(
    "discipline_log",
    """entry_id bigint, id bigint, discipline_code string, title string, description string,
    status string, update_ts timestamp_ntz""",
)
LOGGED_FIELDS = ("discipline_code", "title", "description", "status")

ALL_FEEDS = (
    *RESPONSE_FEEDS,
    PLAN_FILES,
    UNIT_LISTINGS,
    ASSESSMENT_RECORDS,
    DISCIPLINE_LOG,
)

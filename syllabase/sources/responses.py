"""Parse landed API responses into typed records and assign a reject reason to invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, posexplode_outer, struct, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from syllabase.functions import payload
from syllabase.functions.payload import ANY_OBJECT, BIGINT, TEXT, object_schema
from syllabase.operators.keyed import get_latest_records
from syllabase.sources.feeds import DELIVERY_ORDER, ResponseFeed

HTTP_OK = 200
# The `detail` message that the API returns, with status 200, for an unknown key.
NOT_FOUND_DETAIL = "Not found."

NO_ANSWER, HTTP_ERROR = TRANSPORT_REASONS = ("no_answer", "http_error")

_LINEAGE_COLUMNS = ("request_key", "fetched_at", "response_id")


def validate_responses(responses_df: DataFrame, feed: ResponseFeed) -> DataFrame:
    """Add a reject `reason` to invalid responses and the parsed `document` to valid ones."""
    page_schema = object_schema(count=BIGINT, results=ArrayType(feed.record))
    payload_schema, required_field = (
        (page_schema, "results") if feed.paged else (feed.record, "id")
    )
    body_schema = StructType([*payload_schema, StructField("detail", TEXT)])
    parsed_df = responses_df.select("*", payload.parse("body", body_schema))
    is_valid = (
        col("status_code").eqNullSafe(HTTP_OK)
        & col("document")[required_field].isNotNull()
    )
    return parsed_df.select(
        *responses_df.columns,
        when(~is_valid, _get_reject_reason()).alias("reason"),
        when(is_valid, col("document")).alias("document"),
    )


def records(responses_df: DataFrame, feed: ResponseFeed) -> DataFrame:
    """Return the typed records of valid responses, with `request_key` and DELIVERY_ORDER columns.

    Duplicate responses produce duplicate records. Deduplicating here would shuffle every body, so
    callers deduplicate as part of an aggregation that they already need.
    """
    exploded_df = _explode_records(
        _parse_successful_responses(responses_df, feed.record, feed.paged), feed.paged
    )
    return exploded_df.select("record.*", *_LINEAGE_COLUMNS, "position").filter(
        isnotnull("id")
    )


def parse_records_and_rejects(responses_df: DataFrame, feed: ResponseFeed) -> DataFrame:
    """Return the output of `records` plus one row per invalid response, in a single pass.

    Rejected rows have a null `id` and hold the full response and reason in the `rejected` struct.
    """
    rejected_struct = when(isnotnull("reason"), struct(*responses_df.columns, "reason"))
    validated_df = validate_responses(responses_df, feed).select(
        *_LINEAGE_COLUMNS, "document", rejected_struct.alias("rejected")
    )
    exploded_df = _explode_records(validated_df, feed.paged).select(
        "record.*", *_LINEAGE_COLUMNS, "position", "rejected"
    )
    return exploded_df.filter(isnotnull("id") | isnotnull("rejected"))


def latest_records(responses_df: DataFrame, feed: ResponseFeed) -> DataFrame:
    """Return the latest record for each id."""
    return get_latest_records(
        records(responses_df, feed).drop("request_key"), ["id"], DELIVERY_ORDER
    )


def parse_variant_records(responses_df: DataFrame, feed: ResponseFeed) -> DataFrame:
    """Like `records`, but parse each `record` as a map of variants, including undeclared keys."""
    exploded_df = _explode_records(
        _parse_successful_responses(responses_df, ANY_OBJECT, feed.paged), feed.paged
    )
    return exploded_df.filter(payload.decode(col("record")["id"], BIGINT).isNotNull())


def _parse_successful_responses(
    responses_df: DataFrame, record_schema: DataType, paged: bool
) -> DataFrame:
    successful_df = responses_df.filter(col("status_code") == HTTP_OK)
    body_schema = (
        object_schema(results=ArrayType(record_schema)) if paged else record_schema
    )
    return successful_df.select(*_LINEAGE_COLUMNS, payload.parse("body", body_schema))


def _explode_records(parsed_df: DataFrame, paged: bool) -> DataFrame:
    """Explode `document` into `record` and `position`, with a null record if it has none."""
    if not paged:
        return parsed_df.withColumnRenamed("document", "record").withColumn(
            "position", lit(1)
        )
    explode_expr = posexplode_outer("document.results").alias("position", "record")
    exploded_df = parsed_df.select(*parsed_df.drop("document").columns, explode_expr)
    return exploded_df.withColumn("position", col("position") + 1)


def _get_reject_reason() -> Column:
    status, body = col("status_code"), col("body")
    return (
        when(status.isNull(), NO_ANSWER)
        .when(status != HTTP_OK, HTTP_ERROR)
        .when(body.isNull() | ~body.rlike(r"[^ \t\r\n]"), "empty")
        .when(~col("well_formed"), "malformed")
        .when(col("document.detail") == NOT_FOUND_DETAIL, "not_found")
        .otherwise("missing_key")
    )

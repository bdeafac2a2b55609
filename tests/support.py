"""Test helpers for building landing folders and comparing results."""

import json
import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from syllabase import crosscheck
from syllabase.sources import feeds

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,10)": pa.decimal128(38, 10),
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def at(day: int, hour: float = 0) -> datetime:
    """Return a timestamp on the given day of March 2024."""
    return datetime(2024, 3, day) + timedelta(hours=hour)


def make_response(response_id, body, fetched_at, key="1:1", status=200):
    """Build a response table row, serializing the body to JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return response_id, key, status, text, fetched_at


def make_page(response_id, fetched_at, *records):
    return make_response(
        response_id, {"count": len(records), "results": records}, fetched_at
    )


def plan(plan_id, external_ids=(), disciplines=()):
    """Build a plan listing record. Each discipline is either an entry dict or an ID."""
    return {
        "id": plan_id,
        feeds.FIELDS_OF_STUDY: [
            {"ap_isu_id": external_id} for external_id in external_ids
        ],
        feeds.DISCIPLINES: [
            d if isinstance(d, dict) else {"id": d} for d in disciplines
        ],
    }


def write_landing_tables(folder, **tables) -> str:
    """Append one Parquet file of rows to each given table and create any other missing tables empty."""
    for feed in feeds.ALL_FEEDS:
        directory = Path(folder) / f"{feed.name}.parquet"
        if feed.name in tables or not directory.exists():
            columns = [
                column.split() for column in " ".join(feed.columns.split()).split(", ")
            ]
            schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(feed.name, [])
            ]
            directory.mkdir(parents=True, exist_ok=True)
            file = directory / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(pa.Table.from_pylist(records, schema), file)
    return str(folder)


def to_multiset(rows, *columns) -> Counter:
    """Convert rows or selected DataFrame columns to a multiset, rounding floats to 12 significant digits."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(query: str, source: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a landing folder and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for feed in feeds.ALL_FEEDS:
            path = Path(source) / f"{feed.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {feed.name} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        duckdb_types = [
            (name, str(dtype).lower()) for name, dtype, *_ in result.description
        ]
        columns = [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
        ]
        return columns, result.fetchall()


def get_expected_rows(query_name: str, source: str) -> Counter:
    """Run the named reference SQL query on a landing folder and return its rows as a multiset."""
    return to_multiset(run_sql(crosscheck.get_query(query_name), source)[1])


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

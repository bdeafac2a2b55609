"""Lossless CSV exports.

Files are UTF-8 with a header row and RFC 4180 quoting. Null is written as an empty field and the
empty string as `""`. As with warehouse tables, each export goes to a new versioned folder that
supersedes the earlier ones, so concurrent readers of the previous version are unaffected. The
pointer file `<table>/CURRENT` always holds the name of the latest complete version.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from syllabase.folders import Folder
from syllabase.sources.warehouse import FULL, TableParts, Table, create_part_writer

POINTER_FILE = "CURRENT"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_export(folder: str, table: Table, df: DataFrame) -> str:
    """Write `df` as a new version of the table's export and return the output path."""
    path = TableParts(df.sparkSession, f"{folder}/{table.name}").next_path(FULL)
    create_part_writer(table.bind(df)).options(**_CSV_OPTIONS).csv(path)
    table_dir, _, version_name = path.rpartition("/")
    Folder(df.sparkSession, table_dir).put(POINTER_FILE, version_name.encode())
    return path


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's latest export with its declared schema, failing on malformed rows."""
    paths = TableParts(spark, f"{folder}/{table.name}").live()
    if not paths:
        raise FileNotFoundError(f"{folder} holds no export of {table.name}")
    # Empty fields are always read as null. A random nullValue keeps `""` as an empty string.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(paths, schema=table.schema, multiLine=True, mode="FAILFAST")

"""SCD Type 2 history: a key gets a new version whenever its content changes.

A narrow ledger is kept alongside the history, with one entry (a *sighting*) per delivery of a key:
its time and content digest. Late-arriving data can split a run of identical deliveries, so an entry
that was previously a no-op may start a new version. The ledger makes the history independent of
arrival order and batch boundaries, and makes merges idempotent.

Versions are computed from ledger columns alone. Content is joined in afterwards, and only for the
versions that changed.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from syllabase.operators.joins import semi_join, lookup_join, anti_join
from syllabase.operators.keyed import get_latest_records, least, union_by_name
from syllabase.operators.sequences import Sequences
from syllabase.scratch import materialize


@dataclass(frozen=True)
class VersioningSpec:
    """The columns that define how a table is versioned.

    `order` sorts the deliveries of a key and starts with the time column. If the same key and
    `order` values can be redelivered with different content, the highest `revision` takes
    precedence. None of these columns may be null.
    """

    key: str
    order: tuple[str, ...]
    tracked: tuple[str, ...]
    revision: tuple[str, ...] = ()

    @property
    def sighting(self) -> list[str]:
        """The ledger columns. The history adds `version`, `is_current` and the tracked columns."""
        return [self.key, *self.order, *self.revision, "digest"]

    def digest(self) -> Column:
        return row_digest(*self.tracked).alias("digest")


class MergeResult(NamedTuple):
    """Each key's history rows from its first changed version onwards, and the new ledger entries."""

    changed: DataFrame
    new_sightings: DataFrame


def row_digest(*columns: str) -> Column:
    """Return the SHA-256 of the columns. Nulls, empty strings and empty arrays hash differently.

    Null fields are omitted, so tracking a new column creates no version until it is populated.
    """
    return unhex(sha2(to_json(struct(*columns), {"ignoreNullFields": "true"}), 256))


def merge_records(
    history: DataFrame, ledger: DataFrame, batch: DataFrame, rules: VersioningSpec
) -> MergeResult:
    """Merge a batch in which each row is one delivery of its key and includes `rules.digest()`.

    The batch is read several times, mostly for its narrow columns, so it should be materialized.
    """
    batch_entries = batch.select(rules.sighting)
    versions, new_entries = _recompute_changed_versions(
        history, ledger, batch_entries, rules
    )

    content_key = [rules.key, "digest"]
    contents = union_by_name(
        [_select_required_history(history, batch_entries, versions, content_key), batch]
    )
    contents = contents.select(*content_key, *rules.tracked)
    if not history.isEmpty():
        contents = semi_join(contents, versions, *content_key)
    changed = lookup_join(
        versions, contents.dropDuplicates(content_key), content_key, "inner"
    )
    return MergeResult(changed.select(history.columns), new_entries)


def merge_groups(
    history: DataFrame, ledger: DataFrame, batch: DataFrame, rules: VersioningSpec
) -> MergeResult:
    """Merge a batch in which all rows with the same key and time form one delivery.

    A change to any row replaces the whole group. Row order is ignored, but duplicate rows count.
    The revision must be `group_rows`, the row count computed here, so that a partially merged
    delivery is corrected by merging it again in full.
    """
    group_cols = [rules.key, *rules.order]
    batch_entries = materialize(_digest_groups(batch, group_cols, rules.tracked))
    versions, new_entries = _recompute_changed_versions(
        history, ledger, batch_entries, rules
    )

    def union_with_source(
        existing: DataFrame, incoming: DataFrame, *columns: str
    ) -> DataFrame:
        return union_by_name(
            df.select(
                rules.key,
                struct(lit(source_index), *rules.order).alias("_source"),
                *columns
            )
            for source_index, df in enumerate([existing, incoming])
        )

    content_key = [rules.key, "digest"]
    existing = _select_required_history(history, batch_entries, versions, content_key)
    existing_entries = semi_join(
        existing.select(rules.sighting), batch_entries, rules.key
    )
    sources = least(
        union_with_source(existing_entries, batch_entries, "digest"),
        content_key,
        ["_source"],
    )
    versions_with_source = materialize(
        lookup_join(versions, sources, content_key, "inner")
    )
    contents = union_with_source(existing, batch, *rules.tracked)
    changed = lookup_join(
        contents, versions_with_source, [rules.key, "_source"], "inner"
    )
    return MergeResult(changed.select(history.columns), new_entries)


def with_validity_intervals(
    versions: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Set `end_col` to the start of the key's next version and flag the latest as `is_current`."""
    intervals = (
        Sequences.of(versions, [key], [start_col])
        .following(**{end_col: col(start_col)})
        .rows()
    )
    return intervals.withColumn("is_current", isnull(end_col))


def _select_required_history(
    history: DataFrame,
    batch_entries: DataFrame,
    versions: DataFrame,
    content_key: list[str],
) -> DataFrame:
    """Return the current rows, or the full history if late data needs content only in expired rows."""
    current = history.filter("is_current")
    if history.isEmpty():
        return current
    available = current.select(content_key).union(batch_entries.select(content_key))
    return (
        current if anti_join(versions, available, *content_key).isEmpty() else history
    )


def _recompute_changed_versions(
    history: DataFrame,
    ledger: DataFrame,
    batch_entries: DataFrame,
    rules: VersioningSpec,
) -> tuple[DataFrame, DataFrame]:
    """Return each key's versions from the first changed one onwards, and the new ledger entries."""
    if history.isEmpty():
        return _build_versions(batch_entries, rules), batch_entries.distinct()
    # Ledger entries older than the batch keep their predecessor, so they cannot start a new version.
    time_col = rules.order[0]
    recent_entries = ledger.filter(
        col(time_col) >= batch_entries.agg(F.min(time_col)).scalar()
    )
    existing_entries = semi_join(
        union_by_name([history.select(rules.sighting), recent_entries]),
        batch_entries,
        rules.key,
    )
    versions = materialize(
        _build_versions(union_by_name([existing_entries, batch_entries]), rules)
    )
    existing_versions = semi_join(
        history.select(versions.columns), batch_entries, rules.key
    )
    new_versions = anti_join(versions, existing_versions, *versions.columns)
    first_changed = new_versions.groupBy(rules.key).agg(
        F.min("version").alias("_first")
    )
    changed = (
        lookup_join(versions, first_changed, rules.key, "inner")
        .filter("version >= _first")
        .drop("_first")
    )
    return materialize(changed), anti_join(
        batch_entries.distinct(), recent_entries, *rules.sighting
    )


def _build_versions(entries: DataFrame, rules: VersioningSpec) -> DataFrame:
    if rules.revision:
        entries = get_latest_records(
            entries, [rules.key, *rules.order], [*rules.revision, "digest"]
        )
    else:
        entries = entries.distinct()
    version_starts = Sequences.of(entries, [rules.key], rules.order).changes("digest")
    versions = version_starts.numbered("version").following(_successor=lit(True)).rows()
    return versions.withColumn("is_current", isnull("_successor")).drop("_successor")


def _digest_groups(
    df: DataFrame, group_cols: list[str], tracked_cols: tuple[str, ...]
) -> DataFrame:
    """Hash each group by summing 120 bits of its row digests, which avoids collecting its rows."""
    hashed = df.select(*group_cols, F.hex(row_digest(*tracked_cols)).alias("_hex"))
    low, high = (
        F.sum(conv(substring("_hex", start, 15), 16, 10).cast("decimal(28,0)"))
        for start in (1, 16)
    )
    sums = hashed.groupBy(*group_cols).agg(
        count("*").alias("group_rows"), low.alias("_low"), high.alias("_high")
    )
    return sums.select(
        *group_cols, "group_rows", row_digest("_low", "_high").alias("digest")
    )

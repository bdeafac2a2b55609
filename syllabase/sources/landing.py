"""The landing zone, where the downloader writes one Parquet table per feed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from syllabase.folders import Folder
from syllabase.functions.time import load_date
from syllabase.operators.keyed import union_by_name
from syllabase.session import apply_defaults
from syllabase.sources.feeds import PLAN_FILES, Feed
from syllabase.sources.plan_files import read_file_folder


@dataclass(frozen=True)
class Landing:
    """Reads `<folder>/<feed>.parquet`, a file or a directory, with the feed's declared schema."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        if not self.folder:
            raise ValueError("No landing folder was given.")
        apply_defaults(self.spark)

    def read(self, feed: Feed, day: date | None = None) -> DataFrame:
        """Read a feed, filtered to load date `day` if one is given and the feed has `fetched_at`.

        Plan exports are read from individual files if a `plan_files/` folder exists.
        """
        path = f"{self.folder}/{feed.name}"
        if feed == PLAN_FILES and Folder(self.spark, path).exists():
            return read_file_folder(self.spark, path)
        df = self.spark.read.schema(feed.columns).parquet(f"{path}.parquet")
        if not day or "fetched_at" not in df.columns:
            return df
        # Rows land in time order, so one load is concentrated in a few input splits. Without a
        # rebalance, a few tasks would do all the parsing and hashing while other cores sit idle.
        return df.filter(load_date() == day).hint("rebalance")

    def loads(self, *feeds: Feed) -> list[date]:
        """Return the distinct load dates across the given feeds, in ascending order."""
        dates_df = (
            union_by_name(self.read(feed).select(load_date()) for feed in feeds)
            .dropna()
            .distinct()
        )
        return sorted(row.load_date for row in dates_df.collect())

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a streaming DataFrame that picks up newly landed files."""
        reader = self.spark.readStream.schema(feed.columns)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{feed.name}}}.parquet")

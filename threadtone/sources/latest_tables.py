"""Tables deduplicated by id. Upserting a crawl rewrites only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, explode, lit
from pyspark.sql.types import StructType

from threadtone.folders import StoragePath
from threadtone.functions.dates import utc_month
from threadtone.operators.merge import KEY, find_changes, get_latest_fetches
from threadtone.plans.key_filter import anti_join_keys
from threadtone.plans.scratch import materialize
from threadtone.schemas import STRING
from threadtone.sources.outputs import OutputStore, get_history_folder

MONTH_PARTITION_GLOB = "month=*"
UNDATED_PARTITION = "undated"
UNIQUE_MARKER = "_ONE_ROW_PER_ID"


class LatestTable:
    """A Parquet table of the latest fetch per id, partitioned by month of ``created_utc``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = StoragePath(spark, path)
        self._months = OutputStore(self.folder, get_history_folder(self.folder))

    def exists(self) -> bool:
        """Return whether :meth:`create` completed here. Other tables may contain duplicate ids."""
        return not self.folder.is_file() and (self.folder / UNIQUE_MARKER).exists()

    def create(self, df: DataFrame) -> None:
        """Write the latest fetch of each non-null id in ``df``. The path must not exist yet."""
        if self.folder.exists():
            raise FileExistsError(f"{self.folder.path} is taken; name a new folder")
        with OutputStore(self.folder.parent, self._months.history).adding(
            self.folder.name
        ) as staging_dir:
            _with_month(get_latest_fetches(df)).write.parquet(
                staging_dir.path, partitionBy="month"
            )
            (staging_dir / UNIQUE_MARKER).write_text("")

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._read_with_month().drop("month")

    def merge(
        self, crawl_df: DataFrame, tracked_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert a crawl and return its changes (:func:`~threadtone.operators.merge.find_changes`).

        The table is not modified until all affected month partitions have been staged.
        """
        with self._months.replacing(MONTH_PARTITION_GLOB) as staging_dir:
            return self.write_changed_months(crawl_df, staging_dir, tracked_columns)

    def write_changed_months(
        self,
        crawl_df: DataFrame,
        target: StoragePath,
        tracked_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Write the month partitions that :meth:`merge` would replace to ``target``."""
        existing_df = self._read_with_month()
        changes_df = find_changes(existing_df, crawl_df, [*tracked_columns, "month"])
        changes_df = materialize(_with_month(changes_df), "changes")
        # Safe to collect: the result is bounded by the number of calendar months.
        affected_month = explode(array_compact(array("month", "old_month")))
        months = [
            month for (month,) in changes_df.select(affected_month).distinct().collect()
        ]
        if months:
            updated_df = changes_df.where(col("change") == "updated")
            unchanged_df = anti_join_keys(
                existing_df.where(col("month").isin(months)), updated_df, KEY
            )
            merged_df = unchanged_df.unionByName(
                changes_df.select(*existing_df.columns)
            )
            merged_df.write.parquet(target.path, partitionBy="month")
        # A partition with no remaining rows is replaced by an empty folder.
        for month in months:
            (target / f"month={month}").make_folder()
        return changes_df.drop("month", "old_month")

    def _read_with_month(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"{self.folder.path} holds no table with one row per id"
            )
        self._months.finish_replacing()
        return self.folder.read_parquet(StructType([*self.schema]).add("month", STRING))


def _with_month(df: DataFrame) -> DataFrame:
    month = utc_month(col("created_utc")).cast("string")
    return df.withColumn("month", coalesce(month, lit(UNDATED_PARTITION)))

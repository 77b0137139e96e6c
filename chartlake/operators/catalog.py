"""Chart tables in the catalog, each chart file stored once however often a load is tried.

A database holds the tables ``spotify``, ``deezer`` and ``youtube``, partitioned
by period and load, and ``chart_loads``, the record of every file. A load passes
through states: *planned* (its file names are recorded), *written* (charts from
API responses: their CSV files are on disk) and *committed* (all rows are in the
table). Only committed files count as loaded. A load that stopped earlier is taken
up by the next one under its old number; as a load's rows have partitions of
their own, writing them again replaces whatever part was there, and never touches
rows of other loads.

``load_problems`` lists what the latest loads could not use.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import date_from_filename, market_from_filename
from chartlake.tables import DEEZER_SCHEMA, SPOTIFY_SCHEMA, YOUTUBE_SCHEMA
from chartlake.workspace import ensure_checkpoint_dir

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
HISTORY = "history"
# Columns and period column of each platform's table.
PLATFORMS = {"spotify": (SPOTIFY_SCHEMA, "date"), "deezer": (DEEZER_SCHEMA, "date"), "youtube": (YOUTUBE_SCHEMA, "end_date")}
LOADS, PROBLEMS = "chart_loads", "load_problems"
LOADS_SCHEMA = (
    "src_file STRING, market STRING, end_date DATE, origin STRING, rows_stored BIGINT, platform STRING, load_id STRING, state STRING"
)
PROBLEMS_SCHEMA = "name STRING, problem STRING, origin STRING"


class ChartCatalog:
    """The chart tables of ``database``, created at first use; ``location`` is where a new database keeps its files."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        ensure_checkpoint_dir(spark)
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._quoted(database)}{place}")
        for platform, (schema, period) in PLATFORMS.items():
            self._create(platform, f"{schema}, load_id STRING", period, "load_id")
        self._create(LOADS, LOADS_SCHEMA, "platform", "load_id", "state")
        self._create(PROBLEMS, PROBLEMS_SCHEMA, "origin")

    @staticmethod
    def _quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    def name(self, table: str) -> str:
        return f"{self._quoted(self.database)}.{self._quoted(table)}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _create(self, table: str, schema: str, *partitions: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema}) USING parquet PARTITIONED BY ({', '.join(partitions)})"
        )

    def replace(self, table: str, rows: DataFrame, *spread_by: str) -> None:
        """Write ``rows``, replacing the table's partitions that they fall in and no others."""
        before = self.spark.conf.get(OVERWRITE_MODE)
        self.spark.conf.set(OVERWRITE_MODE, "dynamic")
        try:
            # Rows of one partition go to one task, or to several where they are many; what leads to them stays spread.
            rows = rows.hint("rebalance", *spread_by)
            rows.select(*self.table(table).columns).write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(OVERWRITE_MODE, before)

    # ------------------------------------------------------------------ record

    def loaded(self, platform: str) -> DataFrame:
        """``file_name, rows_stored`` of every file whose load was committed."""
        done = self.table(LOADS).where((F.col("platform") == platform) & (F.col("state") == "committed"))
        return done.select(F.col("src_file").alias("file_name"), "rows_stored")

    def unfinished(self, platform: str, origin: str) -> str | None:
        """The number of a load that was planned but not committed."""
        mine = self.table(LOADS).where((F.col("platform") == platform) & (F.col("origin") == origin))
        open_loads = mine.groupBy("load_id").agg(F.max(F.col("state") == "committed").alias("done")).where("not done")
        found = open_loads.orderBy("load_id").first()
        return found["load_id"] if found else None

    def record(self, platform: str, load_id: str, origin: str, state: str, names: DataFrame) -> None:
        """Note the state of a load for each of its files (``src_file``, and ``rows_stored`` once known)."""
        rows = names.select(
            "src_file", market_from_filename(F.col("src_file")).alias("market"), date_from_filename(F.col("src_file")).alias("end_date"),
            F.lit(origin).alias("origin"), F.col("rows_stored") if "rows_stored" in names.columns else F.lit(None).cast("long").alias("rows_stored"),
            F.lit(platform).alias("platform"), F.lit(load_id).alias("load_id"), F.lit(state).alias("state"),
        )
        self.replace(LOADS, rows)

    def report(self, problems: DataFrame) -> None:
        """Replace the list of problems (``name, problem, origin``) of each origin in ``problems``."""
        self.replace(PROBLEMS, problems)

    # -------------------------------------------------------------------- load

    def store(self, platform: str, load_id: str, rows: DataFrame) -> None:
        """Write the rows of a load into its platform's table."""
        self.replace(platform, rows.withColumn("load_id", F.lit(load_id)), PLATFORMS[platform][1])

    def _commit(self, platform: str, load_id: str, origin: str, names: DataFrame) -> None:
        stored = self.table(platform).where(F.col("load_id") == load_id).groupBy("src_file").agg(F.count("*").alias("rows_stored"))
        counted = names.join(stored, "src_file", "left").select("src_file", F.coalesce("rows_stored", F.lit(0)).alias("rows_stored"))
        self.record(platform, load_id, origin, "committed", counted)

    def start_with(self, platform: str, history: DataFrame) -> None:
        """Give an empty table the rows of ``history``; a table that has them is left as it is."""
        if not self.table(LOADS).where((F.col("platform") == platform) & (F.col("origin") == HISTORY)).where("state = 'committed'").isEmpty():
            return
        names = history.select("src_file").distinct()
        self.record(platform, HISTORY, HISTORY, "planned", names)
        self.store(platform, HISTORY, history)
        self._commit(platform, HISTORY, HISTORY, names)

    def load(
        self, platform: str, origin: str, files: DataFrame, shape: Callable[[DataFrame], DataFrame],
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Store ``files``, which are not loaded yet, with the rows that ``shape`` reads from them.

        ``keep`` first writes the files to a raw zone and returns them as read from there.
        """
        files = files.checkpoint()
        if files.isEmpty():
            return
        load_id = self.unfinished(platform, origin) or f"{origin}-{uuid4().hex}"
        names = files.select(F.col("file_name").alias("src_file"))
        self.record(platform, load_id, origin, "planned", names)
        if keep is not None:
            files = keep(files)
            self.record(platform, load_id, origin, "written", names)
        self.store(platform, load_id, shape(files))
        self._commit(platform, load_id, origin, names)

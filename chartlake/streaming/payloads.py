"""Streaming API ingest: saved responses load as they arrive, each once.

The stream is the ``chart_payloads`` table read as a file stream in arrival
order. :class:`PayloadIngest` handles each micro-batch in ``foreachBatch``:

* payloads already processed (a payload log) are skipped, so each
  ``payload_id`` is used once however often it is saved or replayed;
* each chart keeps its latest response: a batch's response replaces the
  chart's rows only if it is newer than the one loaded before (a chart log),
  which makes the streamed result equal to a batch ingest of all responses;
* a chart already in the history tables is never touched;
* each chart is written as a raw CSV file, anew for a newer response, and its
  rows replace the table partitions of their ``(period, src_file)``, so a replay
  writes the same rows again;
* responses that yield no chart are appended to a report table, not fatal.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.operators.writes import append_partitioned, replace_partitions
from chartlake.plans.inbox import PLATFORM_LOADS, conformed
from chartlake.plans.payloads import broken_payloads, deezer_api_files, spotify_api_files, youtube_api_files
from chartlake.sources.inbox import describe_files
from chartlake.sources.rawzone import as_listing, write_chart_csv
from chartlake.streaming.state import history_file_names, read_if_written, sized_by_data

PAYLOAD_SCHEMA = "payload_id BIGINT, feed STRING, market STRING, fetched_at TIMESTAMP_NTZ, body STRING"
PAYLOAD_LOG_SCHEMA = "payload_id BIGINT, batch_id BIGINT"
CHART_LOG_SCHEMA = "feed STRING, file_name STRING, fetched_at TIMESTAMP_NTZ, payload_id BIGINT, batch_id BIGINT"
FEEDS = ("spotify", "deezer", "youtube")


class PayloadIngest:
    """``foreachBatch`` handler that loads new API responses into the feed tables.

    ``tables``: feed -> table path; ``history``: feed -> chart table whose
    file names are loaded already and never replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        album_labels: DataFrame,
        tables: Mapping[str, str],
        csv_zone: str,
        payload_log: str,
        chart_log: str,
        history: Mapping[str, DataFrame] | None = None,
        report: str | None = None,
    ):
        self.spark = spark
        self.album_labels = album_labels
        self.tables = dict(tables)
        self.csv_zone = csv_zone
        self.payload_log = payload_log
        self.chart_log = chart_log
        self.history = dict(history or {})
        self.report = report
        self._history: DataFrame | None = None

    def _history_names(self) -> DataFrame:
        if self._history is None:
            self._history = history_file_names(self.spark, self.history)
        return self._history

    def _files(self, payloads: DataFrame) -> DataFrame:
        return (
            spotify_api_files(payloads, self.album_labels)
            .unionByName(deezer_api_files(payloads))
            .unionByName(youtube_api_files(payloads))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        payloads = batch.dropDuplicates(["payload_id"])
        seen = read_if_written(self.spark, PAYLOAD_LOG_SCHEMA, self.payload_log)
        if seen is not None:
            payloads = payloads.join(seen.select("payload_id"), "payload_id", "left_anti")
        payloads = payloads.persist()

        # Each rendered chart file carries the response it came from.
        files = self._files(payloads).persist()
        stamped = files.select("feed", "file_name", "fetched_at", "payload_id")
        newer = stamped
        logged = read_if_written(self.spark, CHART_LOG_SCHEMA, self.chart_log)
        if logged is not None:
            last = logged.groupBy("feed", "file_name").agg(F.max(F.struct("fetched_at", "payload_id")).alias("last"))
            newer = stamped.join(last, ["feed", "file_name"], "left").where(
                F.col("last").isNull() | (F.struct("fetched_at", "payload_id") > F.col("last"))
            ).drop("last")
        newer = newer.join(self._history_names(), ["feed", "file_name"], "left_anti")
        chosen = files.join(newer.select("feed", "file_name"), ["feed", "file_name"], "left_semi").persist()

        # A newer response replaces both the chart's rows and its CSV file.
        write_chart_csv(self.spark, chosen, self.csv_zone, replace=True)

        listing = describe_files(as_listing(chosen, F.col("fetched_at")))
        for feed, table in self.tables.items():
            layouts, shape, partitions, _ = PLATFORM_LOADS[feed]
            rows = shape(listing.where(F.col("layout").isin(*layouts)))
            replace_partitions(rows, table, partitions)

        if self.report is not None:
            problems = broken_payloads(payloads).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            append_partitioned(problems, self.report, ("batch_id",))

        chart_rows = newer.select("feed", "file_name", "fetched_at", "payload_id", F.lit(batch_id).cast("bigint").alias("batch_id"))
        append_partitioned(chart_rows, self.chart_log, ("feed",))
        append_partitioned(payloads.select("payload_id", F.lit(batch_id).cast("bigint").alias("batch_id")), self.payload_log, ("batch_id",))
        chosen.unpersist()
        files.unpersist()
        payloads.unpersist()


def start_payload_ingest(payloads: DataFrame, handler: PayloadIngest, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the API ingest over a stream of saved responses; progress is kept in ``checkpoint``."""
    writer = payloads.writeStream.foreachBatch(sized_by_data(handler.process)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Everything the API ingest loaded, on shared columns."""
    parts = []
    for feed in FEEDS:
        schema = PLATFORM_LOADS[feed][3]
        table = read_if_written(spark, schema, tables[feed])
        if table is None:
            table = spark.createDataFrame([], schema)
        parts.append(conformed(feed, table))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

"""The whole ingest into catalog tables: complete, repeatable, and able to go on after a stop."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from chartlake.operators.catalog import ChartCatalog
from chartlake.plans import inbox, payloads, refresh
from chartlake.plans.inbox import PLATFORM_TABLES, conformed
from chartlake.tables import DEEZER_SCHEMA, read_table
from chartlake.workspace import new_work_dir

COLUMNS = ["platform", "market", "start_date", "end_date", "rank", "track_name", "artist_names", "source", "src_file"]


def rows_of(table) -> Counter:
    return Counter(map(tuple, table.select(*COLUMNS).collect()))


def stored(catalog) -> Counter:
    return rows_of(refresh.query_catalog(catalog.spark, catalog.database, refresh.ALL_CHARTS))


@pytest.fixture(scope="module")
def expected(spark, sf_small):
    """History, the inbox loads, and the API charts whose names none of these has."""
    total = Counter()
    for platform, table in PLATFORM_TABLES.items():
        held = rows_of(conformed(platform, read_table(spark, sf_small, table)))
        held += rows_of(conformed(platform, getattr(inbox, f"load_{platform}")(spark, sf_small)))
        names = {row[-1] for row in held}
        api = rows_of(conformed(platform, getattr(payloads, f"ingest_{platform}_payloads")(spark, sf_small)))
        assert api
        total += held + Counter({row: n for row, n in api.items() if row[-1] not in names})
    return total


class Stop(Exception):
    pass


@pytest.mark.parametrize("origin,state", [("history", "committed"), ("inbox", "committed"), ("api", "written"), ("api", "committed")])
def test_stopped_load_is_completed(spark, sf_small, expected, origin, state):
    """Stops when a load has written a part of its rows, or its CSV files only."""

    class Stopping(ChartCatalog):
        def store(self, platform, load_id, rows):
            part = load_id.startswith(origin)
            super().store(platform, load_id, rows.where(F.col("rank") % 3 == 0) if part else rows)

        def record(self, platform, load_id, its_origin, its_state, names):
            if (its_origin, its_state) == (origin, state):
                raise Stop
            super().record(platform, load_id, its_origin, its_state, names)

    catalog, csv_zone = refresh.new_catalog(spark), new_work_dir(spark, "csv")
    with pytest.raises(Stop):
        refresh.refresh(Stopping(spark, catalog.database), **refresh.sources(spark, sf_small), csv_zone=csv_zone)
    assert stored(catalog) != expected
    refresh.refresh(catalog, **refresh.sources(spark, sf_small), csv_zone=csv_zone)
    assert stored(catalog) == expected


def test_named_tables_outlive_the_object(spark, tmp_path):
    """A made-up chart, read by name with a bound parameter."""
    name = f"charts_{uuid4().hex}"
    row = (1, 'Say "Hi"', "A, B", "L", dt.date(2024, 1, 5), "es", "deezer-top100-es-2024-01-05.csv")
    history = spark.createDataFrame([row], DEEZER_SCHEMA)
    ChartCatalog(spark, name, str(tmp_path / "db")).start_with("deezer", history)
    ChartCatalog(spark, name).start_with("deezer", history)
    found = refresh.query_catalog(spark, name, "SELECT rank, market FROM deezer WHERE track_name = :title", {"title": row[1]})
    assert [tuple(r) for r in found.collect()] == [(1, "es")]
    assert spark.catalog.currentDatabase() == "default"


def test_gaps_lie_inside_the_history(spark):
    day = dt.date
    held = [
        ("spotify", "es", day(2024, 1, 1)), ("spotify", "es", day(2024, 1, 1)), ("spotify", "es", day(2024, 1, 4)),
        ("deezer", "es", day(2024, 1, 2)), ("youtube", "fr", day(2024, 1, 4)), ("youtube", "fr", day(2024, 1, 19)),
    ]
    gaps = refresh.chart_gaps(spark.createDataFrame(held, "platform string, market string, end_date date"))
    assert sorted(map(tuple, gaps.collect())) == [
        ("spotify", "es", day(2024, 1, 2), day(2024, 1, 2)), ("spotify", "es", day(2024, 1, 3), day(2024, 1, 3)),
        ("youtube", "fr", day(2024, 1, 5), day(2024, 1, 11)), ("youtube", "fr", day(2024, 1, 12), day(2024, 1, 18)),
    ]


def test_problems_are_looked_for_in_every_task(spark, tmp_path):
    catalog = ChartCatalog(spark, "problems_in_every_task", str(tmp_path / "catalog"))
    catalog.report(spark.range(0, 40, 1, 4).selectExpr("concat(spark_partition_id(), '') AS name", "'no date' AS problem", "'inbox' AS origin"))
    assert sorted(r.name for r in catalog.table("load_problems").collect()) == [str(i // 10) for i in range(40)]

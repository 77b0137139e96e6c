"""chartlake: ranked music-chart analytics on Apache Spark.

Daily Spotify and Deezer charts and weekly YouTube charts are loaded from
chart files (CSV) and saved API responses (JSON) into period-partitioned
Parquet tables, and analysed with DataFrame and Spark SQL jobs: who charts
most, how a track moves over time, which record labels lead once their
spelling variants are grouped, and how platforms compare week by week.

Layout:

* ``chartlake.functions`` -- column expressions (credits, dates, file names,
  growth text).
* ``chartlake.sources`` -- readers: chart tables, inbox CSV files, saved JSON
  payloads.
* ``chartlake.operators`` -- reusable DataFrame operators: top-k per group,
  fuzzy string grouping, partitioned writers.
* ``chartlake.plans`` -- the analytical and ingest jobs, each a function of
  ``(spark, tables_dir)``.
* ``chartlake.streaming`` -- Structured Streaming versions of the ingest and
  the running aggregates.
"""

__version__ = "0.1.0"

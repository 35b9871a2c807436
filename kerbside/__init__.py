"""kerbside: Spark jobs for urban mobility sensor data.

Three feeds are handled: road-arc readings (``car``), bicycle counter
readings (``bike``) and multimodal camera counts (``cam``).  The package
lands delimited and zipped extracts into a Parquet lake, rebuilds
day-partitioned tables, finds sensors of different kinds that stand close
together with a grid-based nearest-neighbour join, and lines the feeds up
in time for dashboards.  Everything is a ``DataFrame -> DataFrame``
function so Catalyst plans the whole pipeline.

Layout:

- ``functions``  column expressions (positions, distances, names, times)
- ``operators``  reusable DataFrame operators (catalogues, proximity,
  current readings, time series, quality checks, sketches, models)
- ``sources``    delimited and zipped extracts, the lake and its tables
- ``plans``      the proximity, selection and dashboard models and the
  jobs that read tables by name and store their results
- ``streaming``  incremental ingestion and upserts with Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

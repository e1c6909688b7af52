"""onair: Spark jobs for a radio network's catalogue, staff, schedule and play log.

The package loads raw batches through declarative data-quality rules, numbers
and audits inserted rows, applies keyed updates, ingests the play log as a
stream and reports on airplay, credits, genres, rosters and salaries.  All
work is expressed with DataFrame, Spark SQL and Structured Streaming
operations so that it partitions and scales with the data.

Sub-packages:

* ``functions``  -- column expressions: reading time codes, money and flags,
  upper-casing names and folding text for case- and accent-blind comparison.
* ``operators``  -- reusable DataFrame operators: play-log de-duplication,
  dense key numbering, rule primitives, append by name, the interval overlap
  join, graph components and sketches.
* ``sources``    -- declared schemas of the raw tables and a Parquet store.
* ``plans``      -- the jobs' logic: conforming, checks, loads, audits,
  updates, reports, airplay analytics and learned suggestions.
* ``streaming``  -- Structured Streaming jobs over the play log: ingest,
  hourly listeners and the country report.
* ``jobs``       -- one entry point per job taking ``(spark, folder)``.
"""

__all__ = ["jobs"]

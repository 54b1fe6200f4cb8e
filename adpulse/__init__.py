"""adpulse: advertising event analytics on Apache Spark.

The library validates campaign, behaviour and profile events, sets bad
records aside, enriches events with user and campaign attributes, and
computes funnel counts, click-through, conversion and revenue figures over
event-time windows or whole histories.  Every transform is a function from
DataFrames to DataFrames, so the same code serves batch reads and Structured
Streaming wherever Spark allows.

Layout:

* ``functions``  -- Column expressions (rates, rounding, scores, keys, JSON).
* ``sources``    -- schemas, table readers, message envelopes, sinks.
* ``operators``  -- reusable DataFrame operators (parsing, metrics, windows,
  joins, rankings, dead letters, versioned tables, serving sync).
* ``plans``      -- ready-made reports and jobs over a folder of tables.
* ``streaming``  -- Structured Streaming jobs with checkpointed sinks.
"""

__version__ = "0.1.0"

"""chatlens: batch and streaming analytics for live-stream chat and audience data on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and ``Column`` builders:

* ``functions``  -- column expressions: emote cutting, text and emote polarity, keys, rounding.
* ``operators``  -- table operators: Silver cleaning, the Gold star schema, reports, data checks,
  the live metrics store and its dashboard views, stream-record decoding, heartbeat sequencing.
* ``sources``    -- readers and writers: landed JSON-lines files, Parquet, JSON documents.
* ``plans``      -- whole jobs wired from the operators (nightly warehouse build, scoring job, ...).
* ``streaming``  -- Structured Streaming jobs that keep the live store with idempotent micro-batches.
"""

__version__ = "0.1.0"

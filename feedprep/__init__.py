"""feedprep: recommendation training data and Wide & Deep models as Spark jobs.

The package turns hourly interaction logs (what a user did with a recording)
and hourly feature-snapshot logs (what the ranker knew when it served it) into
labelled, point-in-time-correct examples; encodes them with hashing,
vocabularies, crosses and embeddings; and trains and scores a combined
linear and neural classifier, all as DataFrame plans that Spark partitions
and shuffles.

Sub-packages:

* ``sources``   -- line tables, hourly file ranges, example CSV read/write
* ``functions`` -- column expressions (JSON payload, hashing, subtags, ...)
* ``operators`` -- DataFrame -> DataFrame steps (extract, label, resolve, as-of join, encode)
* ``plans``     -- whole jobs assembled from operators (example builds, ingest, reports)
* ``streaming`` -- the same jobs fed by Structured Streaming
* ``models``    -- distributed FTRL / Adam training and scoring
"""

__version__ = "0.1.0"

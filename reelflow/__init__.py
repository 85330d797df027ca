"""reelflow: a Spark-native ratings analytics and recommendation engine.

The package turns a raw movie-ratings feed into clean profiles, published
keyed tables, exploratory summaries, trained factor models and top-N
recommendations. Every operator is a function from DataFrames to DataFrames
so that Catalyst plans the whole job; only the small per-block linear algebra
of factor scoring runs in Python, inside Arrow-batched pandas functions.

Subpackages:

* ``sources``   -- table readers with declared schemas, CSV exchange, keyed
  publishing, factor-model storage.
* ``functions`` -- column expressions shared by the operators (rating
  validity, z-scores, hash splits, pattern search, tag text).
* ``operators`` -- the batch operators (preparation, quality, exploration,
  search, sketches, factor scoring, training).
* ``plans``     -- ready-made jobs: read the tables under a folder, run one
  named analysis with its standard parameters and return the result.
* ``streaming`` -- Structured Streaming versions of the ingest and serving
  jobs.
"""

__version__ = "0.1.0"

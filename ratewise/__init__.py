"""ratewise: a Spark-native recommendation analytics library.

It cleans raw product reviews into ratings, filters sparse users and products,
builds id dictionaries, trains and tunes explicit-feedback matrix factorisation
(MLlib ALS), scores top-N recommendations in batch and from rating streams, and
answers lookups against the stored recommendation log.

Layout:

- ``ratewise.sources``   readers and writers for tables, streams and model bundles
- ``ratewise.functions`` column expressions (score parsing, JSON decoding, hashing)
- ``ratewise.operators`` DataFrame -> DataFrame building blocks
- ``ratewise.plans``     named jobs over a folder of tables, one per report or step
- ``ratewise.streaming`` Structured Streaming jobs (ingest, dedupe, scoring, upserts)
"""

__version__ = "0.1.0"

"""coview: session co-view recommendations and hot-item lists on Spark.

The package turns raw marketplace click logs, session-view exports and daily
sales feeds into recommendation lists, entirely as DataFrame plans:

* ``coview.functions``  column expressions (line parsing, key hashing)
* ``coview.sources``    daily scans, interaction readers, versioned stores
* ``coview.operators``  reusable steps (parsing, indexing, pairing, ranking)
* ``coview.plans``      the end-to-end jobs
* ``coview.streaming``  incremental versions of the ingest and list jobs
"""

__version__ = "0.1.0"

"""End-to-end jobs, each a function of a session and a tables folder.

* ``clicks``         click-log ingest, day-by-day append, quarantine, health reports
* ``also_viewed``    also-viewed lists and their variants, dictionaries, co-views
* ``related_items``  damped-overlap and cosine neighbors, count matrices, norms
* ``hot_items``      hot lists per category, feed ingest and feed health reports
* ``publish``        key-value store publication, upserts, JSON export, coverage
* ``reports``        feed lateness, daily category sales, list churn
* ``discovery``      approximate statistics, MinHash, graph jobs, ALS, embeddings
* ``defaults``       the default run window and list lengths

``plans/sql`` holds DuckDB SQL stating the exact result of many jobs; the
tests compare the jobs with it.
"""

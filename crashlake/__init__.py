"""crashlake: Spark jobs that turn drifting yearly CSV exports into checked, query-ready tables.

The package is organised by what the code does:

* ``sources``   -- reading export folders and stored tables, writing tables.
* ``functions`` -- reusable ``Column`` expressions (decoding, bucketing, parsing).
* ``operators`` -- reusable ``DataFrame`` operators (keys, reshaping, joins, measures, checks).
* ``plans``     -- the road-accident pipeline, serving datasets, dashboard queries and checks.
* ``streaming`` -- incremental versions of the ingest and the serving datasets.

Everything is expressed with the DataFrame API so Catalyst plans the work; no row passes
through a Python worker in the batch jobs.
"""

__version__ = "0.1.0"

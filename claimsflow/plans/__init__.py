"""Runnable plans: each function takes (spark, data_dir), reads the tables of
that folder and returns the result as a DataFrame.

* ``reports``: the clean table and every report over it.
* ``profiles``: profiles, quality checks, review samples, approximations.
* ``pages``: the recorded page responses as rows, gap and drift reports.
* ``job_runners``: sinks, reconciliations and whole jobs (built in ``jobs``
  and ``landing``, which take DataFrames and output locations).
* ``streams``: the streaming queries, run to the end of the available input.
* ``models``: specialty prediction, claims estimate, drug-mix clusters.

Modules ending in ``_sql`` hold reference statements used by the tests.
"""

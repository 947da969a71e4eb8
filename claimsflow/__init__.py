"""claimsflow: Spark jobs that land, profile, clean, publish and report on
prescription-claims tables whose small counts are blanked for privacy.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation; the runners in :mod:`claimsflow.plans`
read a folder of Parquet tables and compose the operators into reports and
jobs.
"""

__version__ = "0.1.0"

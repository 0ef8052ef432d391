"""Runnable jobs: each takes a SparkSession and a folder of raw tables.

``cinemetry.plans.warehouse``, ``.customers``, ``.churn``, ``.movies``,
``.proximity`` and ``.usage`` hold the jobs of each subject.  Jobs that
produce a stored table write it under the session's output folder (see
``cinemetry.session``) and return the table read back.
"""

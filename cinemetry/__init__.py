"""cinemetry: Spark jobs for a movie-streaming warehouse, churn preparation,
movie search, proximity analysis and cloud-usage metering.

Every job is a function from DataFrames to DataFrames, planned by Catalyst;
I/O happens at the edges (``cinemetry.sources``), and runnable jobs that read
a folder of tables live in ``cinemetry.plans``.
"""

__version__ = "0.1.0"

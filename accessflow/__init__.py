"""Web access-log analytics on Spark: typing, monitoring, archiving and reports.

Operators live in ``accessflow.operators`` (DataFrame transforms that run on
tables and streams alike), sources in ``accessflow.sources``, streaming
queries in ``accessflow.streaming`` and runnable jobs in ``accessflow.plans``.
"""

__version__ = "0.1.0"

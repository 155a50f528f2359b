"""airgrid: air-quality reporting on Spark.

Hourly station readings (long feeds or logger workbooks) are cleaned, laid on
a gap-free hourly grid, averaged over trailing windows and calendar days, and
turned into an index report (0-500) and a health-category report, hourly and
daily. Reports roll up by station, zone and network and merge into a stored,
date-partitioned history. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"

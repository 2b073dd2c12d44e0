"""contrail: a PySpark flight data lake.

Landed flight-tracking records, flight offer pages, offer searches, collection
windows and scraped airport and airline code lists are turned into clean
Parquet tables and joined to find offers for flights that are no longer flown.

Every job is a plain function over Spark ``DataFrame`` and ``Column`` objects.
No function reads the clock, registers a view or changes a session setting.
Only single figures, such as whether a graph job has converged, and bounded
samples that a model is fitted on come to the
driver.  Results do not depend on the session time zone or ANSI mode.
"""

__version__ = "0.1.0"

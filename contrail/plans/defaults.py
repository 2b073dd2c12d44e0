"""Default parameters of the registered queries."""

import datetime as _dt

# Day the analysis runs; the settling cutoff is four days earlier.
AS_OF = _dt.date(2024, 4, 1)
# Extraction date of the airport and airline code lists used for resolution.
CODE_LIST_DATE = _dt.date(2024, 2, 2)
# Processing date under which dimension snapshots are written.
PROCESSED_AT = _dt.date(2024, 4, 1)
LOOKBACK_DAYS = 30

"""Jobs and reports, with one package per subject area.

In each package, the core modules take DataFrames, table names and dates. ``queries`` runs them against
a data directory as functions of ``(spark, data_dir)``, and ``sql`` defines equivalent DuckDB queries
to verify the results independently.
"""

import datetime as dt

# Export date of the tables in a data directory; queries use it as the default as-of date.
EXPORT_DATE = dt.date(2024, 1, 27)

"""tripstack: Spark-native analytics for monthly taxi-trip files.

The package turns raw monthly trip files into a profiled, cleaned and
currency-converted data set, a star-schema warehouse with its reports, and
a tip-prediction model, all as DataFrame jobs that Catalyst plans and Spark
distributes.

Layout:
    functions/  column expressions (rounding, calendar fields, ratios, codes)
    sources/    readers and writers (trip files, zones, exchange rates, CSV, JDBC)
    operators/  DataFrame -> DataFrame transformations (clean, profile, reports, ML)
    plans/      end-to-end jobs that read tables, write outputs and return results
    streaming/  Structured Streaming variants of the intake and its aggregates
"""

__version__ = "0.1.0"

"""tablewash: ingestion and cleansing jobs for Apache Spark.

The library loads delimited text, CSV files and message streams into typed
tables, cleanses them with ordered per-column rules supplied as JSON or as a
table, quarantines rejected rows unchanged, decodes object-change
notifications, and catalogs and lands files incrementally.  Every operator is
a ``DataFrame -> DataFrame`` (or ``Column -> Column``) function that composes
with ``DataFrame.transform`` and works the same in batch and streaming.
"""

__version__ = "0.1.0"

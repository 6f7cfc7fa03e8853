"""strata: history-aware well status analytics on Spark.

The package turns a mutable status source and its captured update feed into
type-2 history, field-level change events, reconciliations with effective-dated
business history and data-quality checks.  Every operator is a
``DataFrame -> DataFrame`` function; the ``plans`` package composes them into
the well pipeline and ``streaming`` runs the incremental parts as Structured
Streaming jobs.
"""

__all__ = ["schemas"]

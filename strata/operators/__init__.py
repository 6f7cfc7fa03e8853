"""DataFrame -> DataFrame operators: sequences, SCD2, history, change events,
reconciliation, interval checks and data-quality checks."""

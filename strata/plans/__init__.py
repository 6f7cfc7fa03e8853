"""The well-status pipeline: models composed from the operators, and the jobs
that build, store, publish and check them.  Every job takes
``(spark, source_dir)`` and returns its published result as a DataFrame."""

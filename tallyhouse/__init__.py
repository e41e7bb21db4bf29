"""General-purpose tabular and time-series analytics on Apache Spark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations, ``sources`` handles
I/O, ``plans`` composes these into batch jobs for each domain, and ``streaming`` runs the same
transformations as streaming queries.
"""

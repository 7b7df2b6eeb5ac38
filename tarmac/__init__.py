"""Airline punctuality analytics and delay prediction on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``ml`` contain DataFrame transformations,
``sources`` handles I/O, ``streaming`` updates tables incrementally, and ``plans`` composes them into jobs.
"""

__version__ = "0.1.0"

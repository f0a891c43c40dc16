"""Harvest prediction and decision support on Apache Spark.

``functions`` builds SQL expressions, ``operators`` provides DataFrame transformations, ``sources``
reads and writes files, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

__version__ = "0.1.0"

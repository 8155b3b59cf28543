"""Spark-native analytics for a web shop's customer, product and order data.

The package is organised by role:

* ``functions`` - column expressions (exact money arithmetic, labels, dates, keys);
* ``sources``   - table loading, CSV/Parquet sinks, landing-file parsing;
* ``operators`` - lazy ``DataFrame -> DataFrame`` building blocks;
* ``plans``     - named jobs that read a table folder and return a result;
* ``streaming`` - Structured Streaming jobs over the order feed.
"""

__version__ = "0.1.0"

"""rillet: keyed batch and stream processing on Spark SQL and Structured Streaming.

The library is a set of plain functions from DataFrame to DataFrame. Every
operator takes a batch or a streaming DataFrame and returns the same schema
for both, so a job written against a table also runs against a stream.

Packages:

* ``rillet.functions`` - column expressions (tokenising, parsing, time).
* ``rillet.operators`` - keyed scans, windows, lateness, routing, dedup.
* ``rillet.sources`` / ``rillet.sinks`` - table, file, database, queue and
  key-value connectors.
* ``rillet.streaming`` - stream replay, run-to-completion, keyed state and
  checkpointed recovery.
* ``rillet.plans`` - the named jobs built from the pieces above.
"""

import sys

from pyspark import cloudpickle

# Python tasks (keyed state, row sinks, the SQLite source) run functions of
# this package. Pickle them by value so executors need not have the package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]

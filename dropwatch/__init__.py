"""dropwatch: file-arrival analytics on Spark.

Files landing in watched directories become keyed file records in an input
log; records are grouped per directory into tumbling time windows with a grace
period for late data, labelled by path rules, and published as one final JSON
event per directory and window; events are then posted to an HTTP endpoint.

The same DataFrame transforms serve batch backfills over log tables and
Structured Streaming jobs over a live log.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's code with Python tasks instead of importing it there.

    Executors then need no installed copy: functions and classes used by
    ``mapInPandas`` and stateful stream operators travel with the task.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

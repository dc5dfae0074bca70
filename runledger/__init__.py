"""runledger: a Spark engine for the run history of batch jobs.

State-change events from an event bus are decoded, validated, looked up in
exported run snapshots, coerced and upserted into a run table that keeps one
current typed row per run. Reports (per-job reliability, fleet summaries,
trends, anomalies) are computed from that table with the DataFrame API.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so tasks that
    run pandas code (``mapInPandas``, ``applyInPandas``) work on executors
    where the package is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""barlytics: per-symbol market bar analytics as Spark DataFrame operators.

Subpackages:
  sources    reading bar tables, uploaded CSV lines, stored reports and the run log
  operators  cleaning, indicators, risk, statistics, forecasts, rules, reports
  functions  column helpers and the small numeric kernels run inside grouped tasks
  plans      ready-to-run jobs that take a folder of tables and return a DataFrame
  streaming  Structured Streaming versions of the ingest, upsert and count jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Grouped pandas passes then run on executors that do not have the package
    installed; only pandas, numpy and pyarrow are needed there.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()

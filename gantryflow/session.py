"""Spark session helpers. The master and all resource settings come from ``spark-submit`` or the cluster defaults."""

import sys
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_SETTINGS_LOCK = threading.Lock()
# Reference count of active default_settings contexts per (session, config key), across all threads.
_ACTIVE_CONTEXTS = Counter()


def open_session(job_name: str) -> SparkSession:
    """Get or create the Spark session for a command-line job."""
    return SparkSession.builder.appName(f"gantryflow {job_name}").getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark config defaults without overriding values set by the deployment."""
    with _SETTINGS_LOCK:
        applied_keys = [
            key
            for key in settings
            if _ACTIVE_CONTEXTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _ACTIVE_CONTEXTS[spark, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in applied_keys:
                _ACTIVE_CONTEXTS[spark, key] -= 1
                if not _ACTIVE_CONTEXTS[spark, key]:
                    del _ACTIVE_CONTEXTS[spark, key]
                    spark.conf.unset(key)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

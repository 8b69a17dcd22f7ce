"""Makes this library importable in the Python workers of a session's executors, and keeps their batches small."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_sent: set[str] = set()

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22


def send_library(spark: SparkSession) -> None:
    """Sends the package to all executors, once for each application.

    Operators that run Python on executors call this, so a job also works where the package is
    installed on the driver's machine alone.
    """
    context = spark.sparkContext
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if context.applicationId in _sent or not os.path.isdir(package):
        return
    archive = os.path.join(tempfile.mkdtemp(), os.path.basename(package))
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
    _sent.add(context.applicationId)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside pass about ``BATCH_BYTES`` to a Python worker at once, unless the session sets a limit of its own.

    By default Spark counts rows, so a batch of long texts takes up tens of megabytes several times
    over: in the executor, in the worker and in what the worker returns.
    """
    if spark.conf.get(BATCH_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_LIMIT)

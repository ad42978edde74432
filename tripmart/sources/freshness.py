"""Know whether a stored table was built from the inputs as they are now.

After a table is written, a fingerprint of its inputs is stored beside it:
file count, total bytes and latest modification time of every input
dataset, read from file-system metadata (no data is read). A later job can
reuse the table when the fingerprint still matches, instead of rebuilding it
from the raw data. A table written without a fingerprint (or a crash between
writing the table and its fingerprint) simply counts as stale.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tripmart import __version__
from tripmart.sources.storage import locate


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    parts = {"version": __version__}
    for p in sorted(paths):
        path, fs = locate(spark, p)
        files = size = latest = 0
        if fs.exists(path):
            it = fs.listFiles(path, True)
            while it.hasNext():
                status = it.next()
                files += 1
                size += status.getLen()
                latest = max(latest, status.getModificationTime())
        parts[p] = [files, size, latest]
    return json.dumps(parts, sort_keys=True)


def stored(spark: SparkSession, path: str) -> str | None:
    """The fingerprint saved at ``path``, if any."""
    p, fs = locate(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def store(spark: SparkSession, path: str, value: str) -> None:
    """Save a fingerprint (one line of text) at ``path``, replacing an old one."""
    p, fs = locate(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(value.encode("utf-8")))
    finally:
        out.close()

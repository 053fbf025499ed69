"""Releases: finished versions of a job's tables, published one after another.

A release is one small JSON file with the next free number below ``releases``. The
file system creates it for one writer only, so two runs never publish the same
number, and a reader always finds a complete version: the last one. Earlier
releases and their tables stay as they are for whoever still reads them.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


#: Seconds after which a file that is not complete counts as left by a stopped writer.
WRITTEN_WITHIN = 10


class OutdatedRelease(RuntimeError):
    """Another run has published since the release that this one builds on."""


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds; nothing if it is missing."""
    system, found = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in system.listStatus(found)) if system.exists(found) else []


def new_folder(out: str) -> str:
    """An unused folder below ``out`` for one run of a job that may be run again or stopped halfway."""
    return f"{out.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def _create(spark: SparkSession, path: str, content: dict) -> bool:
    """Writes a new file; False if there is one already."""
    system, found = _file_system(spark, path)
    data = json.dumps(content).encode()
    if system.getScheme() == "file":
        # Hadoop looks before it creates a local file, which two writers may do at once.
        local = found.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "xb") as file:
                file.write(data)
        except FileExistsError:
            return False
        return True
    try:
        stream = system.create(found, False)
    except Py4JJavaError:
        if system.exists(found):
            return False
        raise
    stream.write(bytearray(data))
    stream.close()
    return True


def _read(spark: SparkSession, path: str) -> dict | None:
    system, found = _file_system(spark, path)
    stream = system.open(found)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    try:
        return json.loads(text)
    except ValueError:  # Its writer is not done, or was stopped.
        return None


def _numbers(spark: SparkSession, out: str) -> list[int]:
    return sorted(int(name) for name in folder_names(spark, f"{out.rstrip('/')}/releases") if name.isdigit())


def last_release(spark: SparkSession, out: str) -> tuple[int, dict]:
    """Number and content of the last complete release below ``out``; 0 and nothing if there is none.

    A file that is still being written is waited for; one whose writer was stopped is passed over.
    """
    patience = time.monotonic() + WRITTEN_WITHIN
    for number in reversed(_numbers(spark, out)):
        while (content := read_release(spark, out, number)) is None and time.monotonic() < patience:
            time.sleep(0.05)
        if content is not None:
            return number, content
    return 0, {}


def read_release(spark: SparkSession, out: str, number: int) -> dict | None:
    """Content of an earlier release."""
    return _read(spark, f"{out.rstrip('/')}/releases/{number:012d}")


def publish(spark: SparkSession, out: str, content: dict, after: int | None = None) -> int:
    """Makes ``content`` the last release below ``out`` and returns its number.

    ``after`` is the release that it builds on. If another run has published since,
    :class:`OutdatedRelease` is raised and the last release stays what it was.
    """
    while True:
        numbers = _numbers(spark, out)
        if after is not None and last_release(spark, out)[0] != after:
            raise OutdatedRelease(f"{out} has changed since release {after}; run again")
        number = max(numbers, default=0) + 1
        if _create(spark, f"{out.rstrip('/')}/releases/{number:012d}", content):
            return number


def reserve_ids(spark: SparkSession, out: str, count: int, above: int) -> int:
    """Reserves ``count`` ids and returns the id before the first: they follow ``above`` and all ids reserved below ``out``."""
    while True:
        number, last = last_release(spark, out)
        start = max(above, last.get("upto", 0))
        try:
            publish(spark, out, {"upto": start + count}, after=number)
        except OutdatedRelease:
            continue
        return start

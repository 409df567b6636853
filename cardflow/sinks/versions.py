"""Table versions behind a pointer file.

A folder may hold versions ``<root>/_versions/<name>/`` and a pointer file
``<root>/_CURRENT`` naming the live one; without a pointer the folder itself
is live. Replacing the pointer is one small-file rename, so every
reader that resolves it afterwards reads only the new version's files, and
readers that resolved it before keep reading the old ones. Paths starting
with ``_`` are hidden from Spark's file listing, so a plain read of the root
never mixes versions either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_note(spark: SparkSession, root: str, name: str) -> str:
    """The line in the small file ``name`` of a table folder; empty if there is none."""
    p, fs = _fs(spark, f"{root}/{name}")
    if not fs.exists(p):
        return ""
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return (jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or "").strip()
    finally:
        stream.close()


def write_note(spark: SparkSession, root: str, name: str, line: str) -> None:
    """Replace the small file ``name`` of a table folder by one rename."""
    tmp, fs = _fs(spark, f"{root}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(line.encode("utf-8")))
    finally:
        out.close()
    dst, _ = _fs(spark, f"{root}/{name}")
    jvm = spark.sparkContext._jvm
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(tmp, dst, opts)


def begun_before(spark: SparkSession, root: str, name: str) -> bool:
    """Mark under ``root`` that the work ``name`` begins; True if an earlier attempt began it.

    Only work that began before can have left rows behind, so only then must
    a writer look for its own earlier output.
    """
    marker, fs = _fs(spark, f"{root}/_attempts/{name}")
    if fs.exists(marker):
        return True
    fs.create(marker, False).close()
    return False


def current_version(spark: SparkSession, root: str) -> str:
    """The folder holding the live files of the table at ``root``."""
    name = read_note(spark, root, POINTER)
    return f"{root}/_versions/{name}" if name else root


def new_version_path(root: str) -> tuple[str, str]:
    name = uuid.uuid4().hex
    return name, f"{root}/_versions/{name}"


def point_to(spark: SparkSession, root: str, name: str) -> None:
    """Make version ``name`` live."""
    write_note(spark, root, POINTER, name)

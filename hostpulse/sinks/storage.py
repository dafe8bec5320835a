"""File-system steps of publishing, through Hadoop's FileSystem API so that the
same code runs on local disk, HDFS or an object store.

Outputs are written by Spark into a staging directory that this run creates,
then renamed into place in one step: readers see a directory either complete
or not at all, and a retried job finds its output already there instead of
adding to it. Nothing here deletes a path it did not create in the same run.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import SparkSession

_WORK_CONF = "spark.checkpoint.dir"
#: What this process has moved into place, and so may remove again.
_placed: set[str] = set()


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Spark output directory is complete once its job committed ``_SUCCESS``."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` in one step; False when ``dst`` already exists."""
    fs, s = _fs(spark, src)
    d = _path(spark, dst)
    if fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        return False
    _placed.add(qualify(spark, dst))
    return True


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move the file ``src`` over ``dst`` in one step: at every moment readers find
    the old file or the new one there."""
    fs, s = _fs(spark, src)
    d = _path(spark, dst)
    fs.mkdirs(d.getParent())
    if fs.getScheme() == "file":
        # Hadoop's own steps would delete the old file first. The checksum beside
        # the new one stays behind, as no reader may find it with the other file.
        os.replace(*(str(fs.makeQualified(p).toUri().getPath()) for p in (s, d)))
        return
    jvm = _jvm(spark)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(s), fs.makeQualified(d), overwrite)


def remove_placed(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process moved into place; False for any other,
    which stays."""
    if (name := qualify(spark, path)) not in _placed:
        return False
    remove_own(spark, path)
    _placed.discard(name)
    return True


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isFile())


def write_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small marker file; False when there is one, which stays as it is.

    It is written under another name first, so a marker is never half there. An
    empty one, left by a run that was stopped, counts as none and moves aside."""
    if read_marker(spark, path):
        return False
    folder, name = path.rsplit("/", 1)
    fs, staged = _fs(spark, f"{folder}/_staging/{name}-{new_tag()}")
    out = fs.create(staged, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if exists(spark, path) and not read_marker(spark, path):
        rename(spark, path, f"{folder}/_incomplete/{name}-{new_tag()}")
    placed = rename(spark, str(staged), path)
    if not placed:
        fs.delete(staged, False)
    return placed


def claim_number(spark: SparkSession, store: str, owner: str, first_free: Callable[[], int]) -> int:
    """The number under which ``owner``, such as one micro-batch of one stream,
    writes to ``store``. The first call claims it, so that no other owner gets
    it even if nothing is written; later calls, as of a replay, find it again."""
    key = hashlib.sha1(owner.encode()).hexdigest()
    claims = f"{store.rstrip('/')}/_claims"
    if recorded := read_marker(spark, f"{claims}/owners/{key}"):
        return int(recorded)
    # A replay after a stop within this function searches from the same number.
    write_marker(spark, f"{claims}/searches/{key}", str(first_free()))
    number = int(read_marker(spark, f"{claims}/searches/{key}"))
    while not write_marker(spark, f"{claims}/numbers/{number}", key) and read_marker(spark, f"{claims}/numbers/{number}") != key:
        number += 1
    write_marker(spark, f"{claims}/owners/{key}", str(number))
    return number


def first_unfinished(spark: SparkSession, store: str, finished: Collection[int]) -> int | None:
    """The lowest claimed number whose owner hasn't written yet."""
    claimed = {int(n) for n in list_files(spark, f"{store.rstrip('/')}/_claims/numbers")}
    return min(claimed - set(finished), default=None)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(str(line))
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging directory that this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def work_root(spark: SparkSession) -> str:
    """Shared working folder of the cluster, from ``spark.checkpoint.dir``.

    Without that setting the folder lies in the warehouse, which the driver and
    every executor share as well."""
    sc = spark.sparkContext
    conf = spark.conf.get(_WORK_CONF, None) or sc.getConf().get(_WORK_CONF, None) or sc.getCheckpointDir()
    return str(conf or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared working folder."""
    return f"{work_root(spark)}/hostpulse/{label}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"


def new_tag() -> str:
    """A version tag that sorts after every earlier tag of this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

"""Where jobs keep the files they write: a shared folder named by the session.

On a cluster every executor must see the folder, so it is the folder named by
`spark.checkpoint.dir`. Only a local session without that setting gets a
private folder, created here once per session.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

#: The JVM only interprets methods of more bytes than this, which makes wide projections several times slower.
METHOD_SETTING, METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit", 8000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder, also set as the checkpoint folder.

    Reads `spark.checkpoint.dir`. When it is unset and the session runs in
    local mode, a private folder is made and set as the context's checkpoint
    folder (the setting itself cannot change after start-up), and later calls
    find it there; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="ordersight-")
        log.info("no %s set; using %s", CHECKPOINT_SETTING, folder)
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A catalog name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """While jobs run in here, Spark splits generated code that the JVM would not compile as one method.

    The session's own setting is restored afterwards, and kept if it is stricter.
    """
    before = spark.conf.get(METHOD_SETTING)
    spark.conf.set(METHOD_SETTING, str(min(int(before), METHOD_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_SETTING, before)

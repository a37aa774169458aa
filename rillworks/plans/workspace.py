"""The shared folder where jobs store intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, ready for `DataFrame.checkpoint`.

    A cluster must name the folder, because every executor has to reach it. Only a local session
    that names none gets a temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlsplit(configured_dir).path not in current_dir
    ):
        folder = configured_dir or _create_local_folder(sc.master)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} share"
        )
    folder = tempfile.mkdtemp(prefix="rillworks-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"

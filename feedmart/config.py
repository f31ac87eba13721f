"""Session settings and the few constants the models depend on."""

from __future__ import annotations

import hashlib
import os
import re
import sys
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Site origin of the listing API, prefixed to a post's `url` to form `post_url`
# (also the default base address of the live HTTP transport).
SITE_ORIGIN = "https://www.reddit.com"
# Label written into the `source` column of bronze envelopes.
DEFAULT_SOURCE = "listing_api"
# Posts asked per listing request when the caller gives no limit.
DEFAULT_LISTING_LIMIT = 5
# Bronze counts as fresh when it holds an envelope this recent.
FRESHNESS_LIMIT_HOURS = 26
# Author name the listing API shows for deleted accounts.
DELETED_AUTHOR = "[deleted]"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every model relies on.

    * UTC session time zone, so `to_date` gives the UTC calendar day.
    * Duplicate JSON keys keep the last value instead of failing the parse.
    * ANSI mode stays on: bad casts and overflowing sums raise.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_code()
    return spark


def ship_code() -> None:
    """Send this package's Python code to executors with the functions that use it.

    The few operators that run Python on executors (pandas UDFs, the fetch
    transport) then work whether or not the package is installed there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that every executor can reach.

    A cluster names its shared folder in ``spark.checkpoint.dir`` (or sets
    it with ``setCheckpointDir``); jobs write there. Only when that setting is absent (a local session) is a
    fresh folder under the system temp directory taken and registered. On a
    cluster a missing setting is an error, as executors would write to their own disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="feedmart-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """A path below the shared folder that every run of a job over the same inputs gets, so that it can go on."""
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:12]}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds `path`, and the path as it takes it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether the folder exists and holds a data file; any other trouble is raised."""
    system, folder = file_system(spark, path)
    if not system.exists(folder):
        return False
    start = len(system.makeQualified(folder).toString())
    files = system.listFiles(folder, True)
    while files.hasNext():
        if not re.search(r"/[_.][^/=]*(/|$)", files.next().getPath().toString()[start:]):
            return True
    return False


def table_path(data_dir: str, name: str) -> str:
    """Path of an input table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def as_instant(value: datetime | str) -> datetime:
    """An aware UTC datetime; naive values and ISO text without offset are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)

"""Where jobs persist what they must: a shared folder taken from the session.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which
every executor can reach.  Only a local session without that setting gets a
folder of its own, under the machine's temporary directory.  Most job runs
take a fresh sub-folder, so runs never overwrite each other; what later runs
must find again, such as staged filings, has a lasting one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerloom/{name}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a job keeps what it has taken from ``source``, the same in every session."""
    root = shared_root(spark)
    # Each session has a folder of its own within the one that was set.
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or root.rpartition("/")[0]
    return f"{root.rstrip('/')}/ledgerloom/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"

"""Where a job keeps the tables it writes for itself.

Written tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by every executor, so lineage cut there
survives the loss of any executor.  Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on local sessions where it is missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder name for one run's written tables; writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(conf).mkdirs(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; it appears under its name once it is complete."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    unfinished = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}")
    out = system.create(unfinished, True)
    out.write(bytearray(text.encode()))
    out.close()
    system.rename(unfinished, target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files under a folder, recursively (a bounded listing of file names)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        name = it.next().getPath().toString()
        base = name.rsplit("/", 1)[-1]
        if base.startswith((".", "_")):
            continue
        if name.endswith(suffix):
            out.append(name)
    return out


def run_together(steps: list) -> list:
    """Run independent steps from driver threads and wait for all; the first error is raised.

    Their jobs belong to the caller's job group, so they are cancelled with it.
    """
    if len(steps) <= 1:
        return [fn(*args) for fn, args in steps]
    inherited = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(inherited(fn), *args) for fn, args in steps]
        return [f.result() for f in futures]

"""Where jobs write their tables.

Jobs that store a result (the events table, summaries, the vector index,
stream outputs) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without one, as on a
laptop or in tests, gets a fresh local folder registered as its checkpoint
folder; on a cluster a missing setting is an error, since executors cannot
share a folder local to one machine.
"""

import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local-mode session without one
    gets a fresh local folder."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
            folder = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def report(message: str) -> None:
    """Tell whoever runs the job what it stored."""
    print(message, file=sys.stderr, flush=True)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    A lost executor then costs a re-read of stored files, not a re-run of
    the plan that produced them.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is absent."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]

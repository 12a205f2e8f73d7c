"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides that turn out small), splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "medgraph") -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks, demos)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        base = configured
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="medgraph-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


_MADE: set[str] = set()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work folder for one run of one job."""
    path = f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``fresh_dir`` named in this process and that no
    DataFrame reads any more. Any other path is refused."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by this run")
    _MADE.discard(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as Parquet to a new folder under the work folder and
    return a DataFrame reading it back.

    This cuts the lineage like a checkpoint, but computes the plan once
    (a reliable RDD checkpoint computes it a second time to write it) and
    stores it columnar and compressed, so later scans read only the columns
    they use.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)

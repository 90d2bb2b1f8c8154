"""Reading the feed's tables and choosing where jobs keep their own files."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet dataset) from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's ``spark.checkpoint.dir``.

    Streams keep checkpoints there and jobs write their tables there, so the
    folder must be visible to every executor.  When the setting is missing
    and Spark runs in local mode, a temporary folder is made and registered
    as the checkpoint dir; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running headwire jobs")
        root = tempfile.mkdtemp(prefix="headwire-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under ``work_root`` for one run of one job."""
    return f"{work_root(spark)}/headwire/{label}-{uuid.uuid4().hex[:12]}"


def _path(spark: SparkSession, path: str) -> tuple:
    """A path as Hadoop knows it, and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    p, fs = _path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job has finished writing ``folder``."""
    p, fs = _path(spark, f"{folder}/_SUCCESS")
    return fs.exists(p)


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and total bytes of the data files directly in ``folder``."""
    p, fs = _path(spark, folder)
    sizes = [f.getLen() for f in fs.listStatus(p) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    return len(sizes), sum(sizes)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made."""
    p, fs = _path(spark, folder)
    fs.delete(p, True)


def publish_folder(spark: SparkSession, staged: str, final: str) -> None:
    """Rename a finished folder, so that readers of its parent see all of its files at once."""
    source, fs = _path(spark, staged)
    if not fs.rename(source, _path(spark, final)[0]):
        raise RuntimeError(f"could not rename {staged} to {final}")


def stream_table(spark: SparkSession, tables_dir: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files (all present files, oldest first).

    A stream source needs a folder or a glob, so a table stored as a single
    file is addressed through a one-file glob.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where one costly row set (decoded payloads) feeds two branches of a
    plan: both read the checkpoint instead of decoding twice, and the
    lineage is cut, so a lost executor recomputes from the checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)

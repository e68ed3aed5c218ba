"""Session helpers: a UTC session for the command line and shared scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SCRATCH_SUBDIR = "_cardscreen_scratch"


def build_session(master: str | None = None, app_name: str = "cardscreen", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpointed chunks of the scoring fold are removed once unreferenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder)
    when the cluster names one.  When none is set, a local session uses a folder
    under its SQL warehouse; on a cluster that folder may be the driver's alone,
    so the job stops.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors reach")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/{SCRATCH_SUBDIR}"
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


#: Rows of a table that a task sorts or folds at most, on average.
ROWS_PER_TASK = 500_000


def partitioned(df: DataFrame, rows: int, columns: list[str], by_range: bool = False) -> DataFrame:
    """``df``, which has about ``rows`` rows, partitioned on ``columns`` so that a task's share stays bounded.

    Up to ROWS_PER_TASK rows for each of the session's shuffle partitions, their number is Spark's choice.
    """
    partitions = -(-rows // ROWS_PER_TASK)
    number = [partitions] if partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return (df.repartitionByRange if by_range else df.repartition)(*number, *columns)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python on executors (the scoring fold, the streaming state
    function) need ``cardscreen`` there.  When it is not installed on the
    cluster, the package is zipped in memory once per application, written
    under the shared checkpoint root and added with ``addPyFile``, as
    ``--py-files`` would do.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{checkpoint_root(spark)}/pyfiles-{app}-{uuid.uuid4().hex[:8]}/cardscreen.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)

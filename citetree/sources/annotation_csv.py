"""The annotation folder: headerless four-column CSV written by job one and
read by job two.

Each run writes its own ``run=<id>`` sub-folder and, once Spark has committed
that write, appends one row per input file to the folder's run log
``_commits`` (a parquet table; names starting with ``_`` are invisible to the
CSV scan). Readers keep only runs found in the log, so output of a run that
stopped before it was recorded is never counted. Appending a second run over
the same files doubles the annotations, which never changes distinct counts.

A run may also retire (descriptor, node) pairs, which ``_retired`` then lists
under its id: their rows in runs logged earlier no longer count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citetree.schemas import ANNOTATIONS
from citetree.sizing import broadcast_if_bounded
from citetree.sources.citation_xml import canonical_path
from citetree.sources.tables import exists

ANNOTATION_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ANNOTATIONS.fields)
RUN_LOG = "_commits"
RETIRED = "_retired"
RUN_LOG_DDL = "run STRING, input_file STRING, committed_at TIMESTAMP"

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def read_run_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """The committed (run, input_file) rows of an annotation folder, or None
    when nothing was ever committed there."""
    path = f"{folder.rstrip('/')}/{RUN_LOG}"
    return spark.read.schema(RUN_LOG_DDL).parquet(path) if exists(spark, path) else None


def uncommitted_files(spark: SparkSession, folder: str, files: Iterable[str]) -> list[str]:
    """Those of ``files``, in their order, that the run log doesn't list.

    The log is compared in Spark; only its entries for ``files`` come back."""
    paths = {f: canonical_path(f) for f in files}
    log = read_run_log(spark, folder)
    if log is None or not paths:
        return list(paths)
    # A path's last part is the same in all spellings, so it finds the entries to compare.
    names = spark.createDataFrame([(n,) for n in {p.rsplit("/", 1)[-1] for p in paths.values()}], "name string")
    found = log.withColumn("name", F.substring_index("input_file", "/", -1)).join(broadcast_if_bounded(names), "name", "left_semi")
    done = {canonical_path(r.input_file) for r in found.select("input_file").distinct().toLocalIterator()}
    return [f for f, p in paths.items() if p not in done]


def write_annotation_run(annotations: DataFrame, folder: str, input_files: list[str], run: str | None = None, retired: DataFrame | None = None) -> str:
    """Write one run's annotations, and the pairs it retires, and record it in the run log.

    The CSV write is one Spark job whose commit publishes all of its part files
    at once; only afterwards is the run logged. A stop in between leaves an
    unlogged folder that readers skip and a restart redoes.
    """
    run = run or new_run_id()
    base = folder.rstrip("/")
    annotations.select("pmid", "descriptor", "major_topic", "tree_number").write.mode("error").options(
        **CSV_OPTIONS
    ).csv(f"{base}/run={run}")
    if retired is not None:
        retired.select("descriptor", "tree_number").write.mode("error").parquet(f"{base}/{RETIRED}/run={run}")
    spark = annotations.sparkSession
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    log_rows = [(run, f, now) for f in input_files] or [(run, None, now)]
    spark.createDataFrame(log_rows, RUN_LOG_DDL).coalesce(1).write.mode("append").parquet(f"{base}/{RUN_LOG}")
    return run


def read_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed annotations of every committed run in ``folder``.

    A folder without a run log (annotations written by other tools as plain
    headerless CSV parts, possibly in sub-folders) is read whole.
    """
    base = folder.rstrip("/")
    log = read_run_log(spark, base)
    if log is None:
        return (
            spark.read.schema(ANNOTATION_DDL)
            .options(**CSV_OPTIONS)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv")
            .csv(base)
        )
    # One row per committed run: bounded by how often the job ran, not by data.
    runs = log.groupBy("run").agg(F.min("committed_at").alias("committed_at"))
    df = spark.read.schema(ANNOTATION_DDL + ", run STRING").options(**CSV_OPTIONS).csv(base)
    rows = df.join(F.broadcast(runs), "run")
    if exists(spark, f"{base}/{RETIRED}"):
        retired = spark.read.schema("descriptor STRING, tree_number STRING, run STRING").parquet(f"{base}/{RETIRED}")
        last = retired.join(runs, "run").groupBy("descriptor", "tree_number").agg(F.max("committed_at").alias("retired_at"))
        rows = rows.join(broadcast_if_bounded(last), ["descriptor", "tree_number"], "left").where("retired_at is null or committed_at >= retired_at")
    return rows.select("pmid", "descriptor", "major_topic", "tree_number")

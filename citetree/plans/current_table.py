"""The current citation table, kept as increments on top of a base.

Each merge writes only its batch: per key ``(pmid, version)`` the latest event,
which is the winning record, or a tombstone when a deletion notice came last. A
reader keeps the greatest event per key over the base and all increments. As
that is a maximum, neither the order of merges nor merging files again matters.

``compact_table`` reduces everything to a new base, so that readers needn't.
The base lists the increments it holds; one that is committed meanwhile isn't
listed, and so is still read. Bases and increments go to fresh folders with
commit logs (``citetree.sources.commit_log``): nothing is overwritten, and what a
stopped merge left behind isn't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citetree.operators.history import current_from_latest, latest_events, replay_events
from citetree.sources.commit_log import attempt_path, chosen_attempts, next_batch, read_log, write_batch
from citetree.sources.tables import exists

_INCREMENTS = "increments"
_BASES = "state"
_HELD = "held"  # increments that each base holds


def _base(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Number and folder of the newest base."""
    chosen = chosen_attempts(spark, f"{table}/{_BASES}")
    row = None if chosen is None else chosen.orderBy(F.desc("batch")).first()
    return None if row is None else (row.batch, attempt_path(f"{table}/{_BASES}", row.batch, row.attempt))


def open_increments(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Committed increments that the newest base doesn't hold: as many as merges since the last compaction."""
    log = read_log(spark, f"{table}/{_INCREMENTS}")
    if log is None:
        return []
    base = _base(spark, table)
    if base is not None and exists(spark, f"{table}/{_HELD}/base={base[0]}"):
        log = log.join(spark.read.parquet(f"{table}/{_HELD}/base={base[0]}"), "attempt", "left_anti")
    return [(r.batch, r.attempt) for r in log.select("batch", "attempt").collect()]


def _read(spark: SparkSession, table: str, increments: list[tuple[int, str]]) -> DataFrame:
    """Latest event of every key."""
    base = _base(spark, table)
    parts = [] if base is None else [spark.read.parquet(base[1]).select("pmid", "version", "pos", "record")]
    if increments:
        parts.append(spark.read.parquet(*[attempt_path(f"{table}/{_INCREMENTS}", *i) for i in increments]).select("pmid", "version", "pos", "record"))
    if not parts:
        raise FileNotFoundError(f"nothing committed in {table}")
    return parts[0] if not increments else latest_events(parts[0].union(parts[-1]) if len(parts) > 1 else parts[0])


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current citations: one row per surviving key with all record columns."""
    table = table.rstrip("/")
    return current_from_latest(_read(spark, table, open_increments(spark, table)))


def merge_batch(spark: SparkSession, table: str, citations: DataFrame, deletes: DataFrame) -> str:
    """Merge delivered files (their records and notices) into the table. Returns the increment's id."""
    return merge_events(spark, table, replay_events(citations, deletes))


def merge_events(spark: SparkSession, table: str, events: DataFrame) -> str:
    """Merge replay events (``pmid, version, pos, record``) into the table."""
    return write_batch(latest_events(events), f"{table.rstrip('/')}/{_INCREMENTS}", 0)


def compact_table(spark: SparkSession, table: str) -> int | None:
    """Write a new base from the last one and all increments since. Returns its number, or None if there are none.

    Merges may go on meanwhile, but only one compaction at a time."""
    table = table.rstrip("/")
    increments = open_increments(spark, table)
    if not increments:
        return None
    number = next_batch(spark, f"{table}/{_BASES}")
    while exists(spark, f"{table}/{_HELD}/base={number}"):  # left by a compaction that stopped
        number += 1
    base = _base(spark, table)
    held = spark.createDataFrame([(a,) for _, a in increments], "attempt string")
    if base is not None and exists(spark, f"{table}/{_HELD}/base={base[0]}"):
        held = held.union(spark.read.parquet(f"{table}/{_HELD}/base={base[0]}"))
    held.coalesce(1).write.parquet(f"{table}/{_HELD}/base={number}")
    write_batch(_read(spark, table, increments), f"{table}/{_BASES}", number)
    return number

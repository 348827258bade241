"""Delivery history: repeated reads, versions, revisions, deletions and the
current state of each citation.

Files are replayed in order of ``loaded_at``, then ``source_file``; inside a
file, records apply in ``file_pos`` order and its deletion notices after them.
The key of a citation is ``(pmid, pmid_version)`` with a null version read as 1.

The current state is a reduction, not a replay: every record and notice is an
event with a replay position, and a key's state is its event with the greatest
position (a record wins, a notice deletes). A maximum is associative and
idempotent, so Spark computes it with map-side partial aggregation, batches
can be merged in any grouping, and rerunning a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citetree.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded

RECORD_COLUMNS = [
    "pmid",
    "pmid_version",
    "source_file",
    "file_pos",
    "loaded_at",
    "status",
    "date_revised",
    "pub_year",
    "journal",
    "title",
    "abstract",
    "headings",
]

RECORD, NOTICE = 0, 1


def version_key(col: str = "pmid_version") -> Column:
    return F.coalesce(F.col(col), F.lit(1)).cast("int")


def file_order(loaded_at: str = "loaded_at", source_file: str = "source_file") -> Column:
    """Sortable position of a delivered file."""
    return F.struct(F.col(loaded_at).alias("loaded_at"), F.col(source_file).alias("source_file"))


def distinct_positions(citations: DataFrame) -> DataFrame:
    """One row per (source_file, file_pos): copies read twice collapse to one.

    Implemented as an aggregate (first value per position), which combines
    map-side, so a position copied many times never reaches one task whole.
    """
    return citations.dropDuplicates(["source_file", "file_pos"])


def replay_events(citations: DataFrame, deletes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Records and notices as events ``pmid, version, pos, record``.

    ``pos`` orders events: file, then records before notices, then file_pos.
    Notices carry a null record. ``columns`` limits the record to the columns
    a caller needs, so the per-key reduction does not carry whole records.
    """
    wanted = None if columns is None else set(columns) | {"pmid", "pmid_version"}
    keep = RECORD_COLUMNS if wanted is None else [c for c in RECORD_COLUMNS if c in wanted]
    rec = citations.where(F.col("pmid").isNotNull()).select(
        "pmid",
        version_key().alias("version"),
        F.struct(
            "loaded_at", "source_file", F.lit(RECORD).alias("kind"), F.col("file_pos").alias("file_pos")
        ).alias("pos"),
        F.struct(*[F.col(c) for c in keep]).alias("record"),
    )
    record_type = rec.schema["record"].dataType
    notes = deletes.where(F.col("pmid").isNotNull()).select(
        "pmid",
        version_key().alias("version"),
        F.struct(
            "loaded_at", "source_file", F.lit(NOTICE).alias("kind"), F.lit(0).alias("file_pos")
        ).alias("pos"),
        F.lit(None).cast(record_type).alias("record"),
    )
    return rec.unionByName(notes)


def latest_events(events: DataFrame) -> DataFrame:
    """Per key, the event with the greatest position (tombstones included)."""
    return events.groupBy("pmid", "version").agg(
        F.max("pos").alias("pos"), F.max_by("record", "pos").alias("record")
    )


def current_from_latest(latest: DataFrame) -> DataFrame:
    """Surviving keys with the winning record's columns; the version is the key's."""
    alive = latest.where(F.col("pos.kind") == RECORD)
    fields = latest.schema["record"].dataType.fieldNames()
    # Taken from the key, pmid and version tell Spark that each citation's row is already in one place.
    keys = {"pmid": F.col("pmid"), "pmid_version": F.col("version").alias("pmid_version")}
    cols = [keys[c] if c in keys else F.col(f"record.{c}").alias(c) for c in fields]
    return alive.select(*cols)


def current_citations(citations: DataFrame, deletes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current citation table: latest record per key unless deleted later.

    ``columns`` restricts the returned record columns (pmid and pmid_version
    are always kept)."""
    return current_from_latest(latest_events(replay_events(citations, deletes, columns)))


def citation_history(citations: DataFrame, deletes: DataFrame) -> DataFrame:
    """Every record that a key held after some file, with the time it was valid.

    A key's last event in a file is its state after that file, and holds until the
    next file that names the key. So the window over a key has one row per file."""
    events = replay_events(citations, deletes, ["source_file", "file_pos"])
    after_file = events.groupBy("pmid", "version", "pos.loaded_at", "pos.source_file").agg(F.max("pos").alias("pos"))
    later = Window.partitionBy("pmid", "version").orderBy("loaded_at", "source_file")
    states = after_file.select("*", F.lead("pos").over(later).alias("next")).where(F.col("pos.kind") == RECORD)
    return states.select(
        "pmid",
        F.col("version").alias("pmid_version"),
        "source_file",
        "pos.file_pos",
        F.col("loaded_at").alias("valid_from"),
        F.col("next.loaded_at").alias("valid_to"),
        F.when(F.col("next.kind") == RECORD, "replaced").when(F.col("next.kind") == NOTICE, "deleted").alias("ended_by"),
    )


def deletion_outcomes(
    citations: DataFrame, deletes: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per distinct notice: did it remove a delivered citation (a record of the
    key in an earlier or the same file), and does the key come back later?

    Citation records are first reduced to the keys that have notices (a
    semi-join), then to the earliest and latest file of each key.
    """
    notes = deletes.select("pmid", "pmid_version", "source_file", "loaded_at").distinct()
    keys = notes.select("pmid", version_key().alias("version")).distinct()
    spans = (
        citations.where(F.col("pmid").isNotNull())
        .select("pmid", version_key().alias("version"), file_order().alias("f"))
        .join(broadcast_if_bounded(keys, broadcast_rows), ["pmid", "version"], "left_semi")
        .groupBy("pmid", "version")
        .agg(F.min("f").alias("first_file"), F.max("f").alias("last_file"))
    )
    n = notes.select("*", version_key().alias("version"), file_order().alias("f"))
    return n.join(spans, ["pmid", "version"], "left").select(
        "pmid",
        "pmid_version",
        "source_file",
        "loaded_at",
        F.coalesce(F.col("first_file") <= F.col("f"), F.lit(False)).alias("matched"),
        F.coalesce(F.col("last_file") > F.col("f"), F.lit(False)).alias("reappears"),
    )


def pmid_version_history(citations: DataFrame, deletes: DataFrame) -> DataFrame:
    """Per delivered pmid: positions, files, versions, first and last load,
    and the number of deletion notices naming it."""
    recs = distinct_positions(citations.where(F.col("pmid").isNotNull()))
    hist = recs.groupBy("pmid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(version_key()).alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    dels = deletes.groupBy("pmid").agg(F.count(F.lit(1)).alias("deletes"))
    return hist.join(dels, "pmid", "left").select(
        "pmid", "records", "files", "versions", "first_loaded", "last_loaded",
        F.coalesce("deletes", F.lit(0)).alias("deletes"),
    )


def late_revisions(citations: DataFrame) -> DataFrame:
    """Records stating an older revision date than an earlier record of the
    same pmid (replay order: file, then file_pos).

    The greatest earlier date is split in two parts so that no task ever holds
    all deliveries of one pmid:

    * across files: the greatest date per (pmid, file), an aggregate combined
      map-side, then a running maximum over each pmid's files (one row per
      file that delivered the pmid);
    * inside the record's own file: a running maximum over the records of that
      pmid in that file (bounded by the size of one delivered file).
    """
    recs = distinct_positions(
        citations.where(F.col("pmid").isNotNull() & F.col("date_revised").isNotNull())
    ).select("pmid", "source_file", "file_pos", "loaded_at", "date_revised")
    per_file = recs.groupBy("pmid", "loaded_at", "source_file").agg(F.max("date_revised").alias("file_max"))
    files_before = (
        Window.partitionBy("pmid").orderBy("loaded_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_files = per_file.select(
        "pmid", "source_file", F.max("file_max").over(files_before).alias("earlier_files_max")
    )
    in_file_before = (
        Window.partitionBy("pmid", "source_file").orderBy("file_pos").rowsBetween(Window.unboundedPreceding, -1)
    )
    with_in_file = recs.select("*", F.max("date_revised").over(in_file_before).alias("in_file_max"))
    prior = F.greatest("earlier_files_max", "in_file_max")
    return (
        with_in_file.join(earlier_files, ["pmid", "source_file"])
        .select("pmid", "source_file", "file_pos", "date_revised", prior.alias("prior_date_revised"))
        .where(F.col("date_revised") < F.col("prior_date_revised"))
    )


def heading_revisions(citations: DataFrame) -> DataFrame:
    """What each re-delivery of a citation version changed in its indexing.

    For every record of a key ``(pmid, pmid_version or 1)`` after its first
    delivery (replay order; a position read twice counts once): the distinct
    non-null descriptors it adds and removes relative to the key's previous
    record. Only records that change something are returned.

    The previous record is found without gathering a key's deliveries in one
    task: inside a file by a window over (key, file) in file_pos order, and
    across files from each file's last record of the key, shifted by a window
    over the key's files (one row per file).
    """
    key = ["pmid", "version"]
    recs = distinct_positions(citations.where(F.col("pmid").isNotNull())).select(
        "pmid",
        version_key().alias("version"),
        "loaded_at",
        "source_file",
        "file_pos",
        F.array_sort(
            F.array_distinct(F.filter(F.coalesce(F.col("headings.descriptor"), F.array()), lambda d: d.isNotNull()))
        ).alias("ds"),
    )
    in_file = Window.partitionBy(*key, "source_file").orderBy("file_pos")
    recs = recs.select(
        "*",
        F.lag("ds").over(in_file).alias("prev_in_file"),
        F.lag("file_pos").over(in_file).alias("prev_pos_in_file"),
    )
    last_in_file = recs.groupBy(*key, "loaded_at", "source_file").agg(
        F.max_by("ds", "file_pos").alias("last_ds"), F.max("file_pos").alias("last_pos")
    )
    by_file = Window.partitionBy(*key).orderBy("loaded_at", "source_file")
    prev_file = last_in_file.select(
        *key,
        "source_file",
        F.lag("last_ds").over(by_file).alias("prev_file_ds"),
        F.lag("source_file").over(by_file).alias("prev_file"),
        F.lag("last_pos").over(by_file).alias("prev_file_pos"),
    )
    joined = recs.join(prev_file, [*key, "source_file"])
    same_file = F.col("prev_pos_in_file").isNotNull()
    prev_ds = F.when(same_file, F.col("prev_in_file")).otherwise(F.col("prev_file_ds"))
    has_prev = same_file | F.col("prev_file").isNotNull()
    out = joined.where(has_prev).select(
        "pmid",
        F.col("version").alias("pmid_version"),
        "source_file",
        "file_pos",
        F.when(same_file, F.col("source_file")).otherwise(F.col("prev_file")).alias("previous_source_file"),
        F.when(same_file, F.col("prev_pos_in_file")).otherwise(F.col("prev_file_pos")).alias("previous_file_pos"),
        F.array_except("ds", prev_ds).alias("added"),
        F.array_except(prev_ds, "ds").alias("removed"),
    )
    return out.where((F.size("added") > 0) | (F.size("removed") > 0))


def duplicate_records(citations: DataFrame) -> DataFrame:
    """Positions read more than once, with their pmid and number of copies."""
    return (
        citations.groupBy("source_file", "file_pos")
        .agg(F.max("pmid").alias("pmid"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )

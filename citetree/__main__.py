"""Command line for the batch jobs, for ``spark-submit`` or ``python -m citetree``.

    python -m citetree annotate  --citations 'in/*.xml.gz' --vocabulary tree.csv.gz --output ann/ [--quarantine q/] [--files-per-run 200]
    python -m citetree report    --annotations ann/ --vocabulary tree.csv.gz --output report/ [--root A11]
    python -m citetree reports   --tables folder/ --output reports/ [--roots A11,C04]
    python -m citetree merge     --tables folder/ --table current/
    python -m citetree validate  --vocabulary tree.csv.gz --accepted accepted/
    python -m citetree vocabulary --vocabulary tree.csv.gz --output vocab/
    python -m citetree stream-annotate --landing in/ --vocabulary tree.csv.gz --output ann/ --checkpoint ck/ [--interval '5 minutes']
    python -m citetree stream-merge    --landing in/ --notices notices/ --table current/ --checkpoint ck/ [--interval '5 minutes']
    python -m citetree stream-report   --landing in/ --vocabulary tree.csv.gz --output report/ --checkpoint ck/ [--root A11]
    python -m citetree stream-daily    --landing in/ --vocabulary tree.csv.gz --output daily/ --checkpoint ck/ [--root A11]
    python -m citetree stream-weekly   --landing in/ --state weekly/ --checkpoint ck/ [--lateness-days 30]

``annotate`` is restartable: it annotates only files its output folder has not
recorded yet. The session comes from ``SparkSession.builder.getOrCreate()``, so
cluster settings are those of the submitting environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from citetree.operators.vocabulary import Vocabulary
from citetree.plans import current_table, file_jobs
from citetree.sources.tables import read_citations_table, read_deletes_table, read_vocabulary_table
from citetree.streaming.annotate_stream import start_annotation_stream
from citetree.streaming.daily_counts import start_daily_node_counts
from citetree.streaming.merge_stream import start_current_table_stream
from citetree.streaming.subtree_counts import start_subtree_count_stream
from citetree.streaming.weekly_revisions import start_weekly_revisions


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="citetree")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("annotate", help="citation XML to annotation CSV (restartable)")
    a.add_argument("--citations", required=True, nargs="+")
    a.add_argument("--vocabulary", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--quarantine")
    a.add_argument("--files-per-run", type=int, default=200)
    r = sub.add_parser("report", help="annotation folder to one ordered subtree report file")
    r.add_argument("--annotations", required=True)
    r.add_argument("--vocabulary", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--root", default="A11")
    m = sub.add_parser("reports", help="one report file per root, from parquet tables")
    m.add_argument("--tables", required=True)
    m.add_argument("--output", required=True)
    m.add_argument("--roots", default=None)
    g = sub.add_parser("merge", help="merge delivered records and deletion notices into the current table")
    g.add_argument("--tables", required=True)
    g.add_argument("--table", required=True)
    c = sub.add_parser("compact", help="reduce the current table's increments to a new base")
    c.add_argument("--table", required=True)
    v = sub.add_parser("validate", help="check vocabulary lines; write accepted lines")
    v.add_argument("--vocabulary", required=True)
    v.add_argument("--accepted", required=True)
    v.add_argument("--problems")
    vb = sub.add_parser("vocabulary", help="write the vocabulary's lines, closure and names as parquet")
    vb.add_argument("--vocabulary", required=True)
    vb.add_argument("--output", required=True)
    sa = sub.add_parser("stream-annotate", help="annotate citation XML files as they land")
    sa.add_argument("--landing", required=True)
    sa.add_argument("--vocabulary", required=True)
    sa.add_argument("--output", required=True)
    sa.add_argument("--checkpoint", required=True)
    sa.add_argument("--quarantine")
    sa.add_argument("--interval", help="run continuously at this interval; default: drain and stop")
    sm = sub.add_parser("stream-merge", help="merge record and notice files into the current table as they land")
    sm.add_argument("--landing", required=True)
    sm.add_argument("--notices", required=True)
    sm.add_argument("--table", required=True)
    sm.add_argument("--checkpoint", required=True)
    sm.add_argument("--interval")
    for name, help_text in (
        ("stream-report", "keep the subtree report current as record files land"),
        ("stream-daily", "distinct citations per arrival day and node as record files land"),
    ):
        sr = sub.add_parser(name, help=help_text)
        sr.add_argument("--landing", required=True)
        sr.add_argument("--vocabulary", required=True)
        sr.add_argument("--output", required=True)
        sr.add_argument("--checkpoint", required=True)
        sr.add_argument("--root", default="A11")
        sr.add_argument("--interval")
    sw = sub.add_parser("stream-weekly", help="revisions per revision week, dropping late records")
    sw.add_argument("--landing", required=True)
    sw.add_argument("--state", required=True)
    sw.add_argument("--checkpoint", required=True)
    sw.add_argument("--lateness-days", type=int, default=30)
    sw.add_argument("--interval")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"citetree-{args.command}").getOrCreate()
    if args.command == "annotate":
        vocab = file_jobs.load_vocabulary(spark, args.vocabulary)
        runs = file_jobs.annotate_pending_files(
            spark, args.citations, vocab, args.output, args.quarantine, files_per_run=args.files_per_run
        )
        print(f"committed runs: {len(runs)}")
    elif args.command == "report":
        vocab = file_jobs.load_vocabulary(spark, args.vocabulary)
        file_jobs.report_from_folder(spark, args.annotations, vocab, args.output, args.root)
    elif args.command == "reports":
        roots = args.roots.split(",") if args.roots else None
        vocab = Vocabulary(read_vocabulary_table(spark, args.tables))
        file_jobs.write_multi_root_reports(spark, read_citations_table(spark, args.tables), vocab, args.output, roots)
    elif args.command == "merge":
        sid = current_table.merge_batch(
            spark, args.table, read_citations_table(spark, args.tables, spread=False), read_deletes_table(spark, args.tables)
        )
        print(f"committed increment: {sid}")
    elif args.command == "compact":
        print(f"committed base: {current_table.compact_table(spark, args.table)}")
    elif args.command == "stream-annotate":
        vocab = file_jobs.load_vocabulary(spark, args.vocabulary)
        start_annotation_stream(
            spark, args.landing, vocab, args.output, args.checkpoint, args.quarantine,
            available_now=args.interval is None, interval=args.interval,
        ).awaitTermination()
    elif args.command == "stream-merge":
        start_current_table_stream(
            spark, args.landing, args.notices, args.table, args.checkpoint,
            available_now=args.interval is None, interval=args.interval,
        ).awaitTermination()
    elif args.command in ("stream-report", "stream-daily"):
        vocab = file_jobs.load_vocabulary(spark, args.vocabulary)
        start = start_subtree_count_stream if args.command == "stream-report" else start_daily_node_counts
        start(
            spark, args.landing, vocab, args.output, args.checkpoint, root=args.root,
            available_now=args.interval is None, interval=args.interval,
        ).awaitTermination()
    elif args.command == "stream-weekly":
        start_weekly_revisions(
            spark, args.landing, args.state, args.checkpoint, lateness_days=args.lateness_days,
            available_now=args.interval is None, interval=args.interval,
        ).awaitTermination()
    elif args.command == "vocabulary":
        file_jobs.load_vocabulary(spark, args.vocabulary).save(args.output, mode="error")
    elif args.command == "validate":
        problems = file_jobs.validate_vocabulary_file(spark, args.vocabulary, args.accepted)
        if args.problems:
            problems.write.mode("error").parquet(args.problems)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""History jobs on rows built here, checked against brute force."""

import datetime as dt
import random

from citetree.operators.history import late_revisions

SCHEMA = "pmid bigint, source_file string, file_pos int, loaded_at timestamp, date_revised date"


def test_late_revisions_against_brute_force(spark):
    rnd = random.Random(5)
    files = [(f"f{i:02d}", dt.datetime(2026, 1, 1) + dt.timedelta(days=i // 2)) for i in range(12)]
    rows = []
    for name, loaded in files:
        for pos in range(1, 60):
            pmid = rnd.choice([1, 1, 1, 2, 3, 4, 5, None])  # pmid 1 is hot
            date = None if rnd.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(400))
            rows.append((pmid, name, pos, loaded, date))
    rows += rows[:25]  # positions read twice
    got = {(r.source_file, r.file_pos): (r.date_revised, r.prior_date_revised) for r in late_revisions(spark.createDataFrame(rows, SCHEMA)).collect()}

    recs = sorted({(r[1], r[2]): r for r in rows if r[0] is not None and r[4] is not None}.values(), key=lambda r: (r[3], r[1], r[2]))
    expected, best = {}, {}
    for pmid, name, pos, _, date in recs:
        if pmid in best and date < best[pmid]:
            expected[(name, pos)] = (date, best[pmid])
        best[pmid] = max(best.get(pmid, date), date)
    assert got == expected and expected

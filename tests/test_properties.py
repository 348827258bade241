"""Property checks on generated inputs: prefix expansion against a plain
statement of the rule, and vocabulary CSV round trips of awkward names."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citetree.functions.paths import ancestor_paths, explode_prefixes
from citetree.sources.vocabulary_csv import read_vocabulary_csv
from tests.files import write_gz

segment = st.text(alphabet="AB01", min_size=0, max_size=3)
paths = st.lists(segment, min_size=1, max_size=5).map(".".join).map(lambda p: p if p else "A")


def expected_prefixes(path: str) -> list[str]:
    stripped = path.rstrip(".")
    parts = stripped.split(".")
    return [".".join(parts[:k]) for k in range(1, len(parts) + 1)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(paths, min_size=1, max_size=30))
def test_prefixes_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: r.a for r in df.select("t", ancestor_paths("t").alias("a")).collect()}
    assert got == {v: expected_prefixes(v) for v in values}
    exploded = explode_prefixes(df, "t", ["t"], alias="p").collect()
    assert sorted((r.t, r.p) for r in exploded) == sorted((v, p) for v in values for p in expected_prefixes(v))


names = st.text(alphabet=st.sampled_from(list('ab ,"éγ')), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=20))
def test_vocabulary_names_round_trip(spark, tmp_path_factory, values):
    def quote(v):
        return '"' + v.replace('"', '""') + '"'

    lines = [f"D{i:06d},{quote(v)},A11.{i:03d}" for i, v in enumerate(values)]
    folder = str(tmp_path_factory.mktemp("vocab"))
    path = write_gz(folder, "v.csv.gz", "\n".join(lines) + "\n")
    got = read_vocabulary_csv(spark, path).orderBy("line_no").collect()
    assert [r.name for r in got] == values
    assert [r.line_no for r in got] == list(range(1, len(values) + 1))

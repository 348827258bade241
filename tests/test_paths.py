from pyspark.sql import functions as F

from citetree.functions.paths import ancestor_paths, ancestors_with_steps, parent_path, path_depth, top_segment


def test_ancestor_paths_edge_cases(spark):
    df = spark.createDataFrame([("A11.251.210",), ("A11.",), ("A..b",), ("A11",), (None,)], "t string")
    got = {r.t: r.a for r in df.select("t", ancestor_paths("t").alias("a")).collect()}
    assert got["A11.251.210"] == ["A11", "A11.251", "A11.251.210"]
    assert got["A11."] == ["A11"]
    assert got["A..b"] == ["A", "A.", "A..b"]
    assert got["A11"] == ["A11"]
    assert got[None] is None


def test_parent_depth_root_and_steps(spark):
    df = spark.createDataFrame([("A11.251.210",), ("B01",)], "t string")
    rows = {
        r.t: r
        for r in df.select(
            "t",
            parent_path("t").alias("p"),
            path_depth("t").alias("d"),
            top_segment("t").alias("r"),
            ancestors_with_steps("t").alias("s"),
        ).collect()
    }
    assert rows["A11.251.210"].p == "A11.251" and rows["A11.251.210"].d == 3 and rows["A11.251.210"].r == "A11"
    assert rows["B01"].p is None and rows["B01"].d == 1
    assert [(x.ancestor, x.steps) for x in rows["A11.251.210"].s] == [("A11.251.210", 0), ("A11.251", 1), ("A11", 2)]


def test_every_emitted_node_has_its_parent(spark, small):
    from citetree.plans import table_jobs

    ann = table_jobs.annotations(spark, small)
    nodes = ann.select("pmid", "descriptor", "tree_number").distinct()
    parents = nodes.where(path_depth("tree_number") > 1).select(
        "pmid", "descriptor", parent_path("tree_number").alias("tree_number")
    )
    assert parents.join(nodes, ["pmid", "descriptor", "tree_number"], "left_anti").count() == 0
    assert ann.where(F.col("tree_number").endswith(".")).count() == 0

import os

from citetree.operators.report import subtree_report
from citetree.operators.vocabulary import Vocabulary
from tests.helpers import rows_of_spark


def test_saved_vocabulary_equals_derived(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/descriptor_tree.parquet")
    derived = Vocabulary(lines)
    folder = os.path.join(scratch, "vocab")
    derived.save(folder)
    loaded = Vocabulary.load(spark, folder)
    assert rows_of_spark(loaded.closure) == rows_of_spark(derived.closure)
    assert rows_of_spark(loaded.names) == rows_of_spark(derived.names)
    assert loaded.row_bound == derived.row_bound
    cit = spark.read.parquet(f"{odd}/citations.parquet")
    assert rows_of_spark(subtree_report(cit, loaded)) == rows_of_spark(subtree_report(cit, derived))

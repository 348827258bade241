"""Rearrange texts so that a model learns to fill in what is missing in the middle.

A text is cut into prefix, middle and suffix at two random places between its
units, which are runs of letters and single other characters. The middle moves to
the end. Marks tell the parts apart: ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle.

The number of units is counted first. Each row then gets a pattern of its own,
which takes so many units for the prefix and so many for the middle, and one
match of it rearranges the whole text. The quantifiers are possessive: the match
never steps back, and its stack doesn't grow with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = "[A-Za-z]+|[^A-Za-z]"
_UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
_MARK = "<[PSM]>"
_ORDERS = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}


def _draws(key: Column, seed: int) -> list[Column]:
    """Four random numbers below 2**32, fixed by the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` (key, text, ...) with ``n``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the texts are rearranged, and of those ``suffix_first`` percent
    have the suffix before the prefix (``form`` is ``spm``, else ``psm``). All
    others keep their text (``plain``), as do empty and null texts, whose output
    is empty, and texts that hold one of the marks. ``n`` is the number of units.
    Lengths are in characters, and null for a plain text. A row's cuts depend on
    its key and ``seed`` only, so rows that repeat a key and text are rearranged
    alike. A null key counts as an empty one. Columns of these names are replaced.
    """
    first, second, chosen, order = _draws(F.col("_key"), seed)
    text = F.coalesce("text", F.lit(""))
    form = F.when((text == "") | text.rlike(_MARK) | (chosen % 100 >= percent), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    low, high = (f(first % (F.col("n") + 1), second % (F.col("n") + 1)) for f in (F.least, F.greatest))
    pattern = F.concat(F.lit(rf"\A({_UNIT}{{"), low, F.lit(rf"}}+)({_UNIT}{{"), high - low, F.lit(r"}+)((?s:.*+))\z"))
    replacement = F.when(F.col("form") == "spm", _ORDERS["spm"]).otherwise(_ORDERS["psm"])
    output = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, replacement))

    docs = docs.withColumn("_key", F.col(key)).withColumns({"n": F.regexp_count(text, F.lit(UNITS)).cast("long"), "form": form})
    docs = docs.withColumn("output", output)
    after_prefix = F.when(F.col("form") == "psm", F.locate("<S>", "output")).otherwise(F.locate("<M>", "output"))
    before_prefix = F.when(F.col("form") == "psm", 1).otherwise(F.locate("<P>", "output"))
    moved = F.col("form") != "plain"
    lengths = {
        "prefix_chars": F.when(moved, (after_prefix - before_prefix - 3).cast("long")),
        "middle_chars": F.when(moved, (F.char_length("output") - F.locate("<M>", "output") - 2).cast("long")),
    }
    return docs.withColumns(lengths).drop("_key")


def restore(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, _MARK)
    prefix, suffix = (F.when(form == "psm", parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def rearranged_documents(spark, folder: str) -> DataFrame:
    """How every document of ``folder`` was rearranged, with digests of the result and of the text restored from it."""
    docs = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    restored = F.sha2(restore(F.col("output"), F.col("form")), 256)
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), restored.alias("restored_sha256"))

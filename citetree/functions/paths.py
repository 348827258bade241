"""Dotted-path arithmetic for the subject hierarchy.

A node is a path such as ``A11.251.210``; its parent drops the last segment and
its root is the first segment. Every function returns a Column built from
built-in expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _prefix(path: Column, segments: Column) -> Column:
    """The first ``segments`` dot-separated segments of ``path``."""
    return F.call_function("substring_index", path, F.lit("."), segments)


def strip_trailing_dots(path: Column | str) -> Column:
    """``A11.`` becomes ``A11``; inner empty segments (``A..b``) are kept."""
    return F.regexp_replace(_col(path), r"\.+$", "")


def path_depth(path: Column | str) -> Column:
    """Number of dot-separated segments, empty inner segments included."""
    return F.size(F.split(_col(path), r"\.", -1))


def ancestor_paths(path: Column | str) -> Column:
    """Every dotted prefix of the path, shortest first, the path itself last.

    Trailing dots are stripped first, so ``A11.`` gives ``[A11]`` and
    ``A..b`` gives ``[A, A., A..b]``. Null stays null.
    """
    p = strip_trailing_dots(path)
    return F.transform(
        F.sequence(F.lit(1), path_depth(p)),
        lambda i: _prefix(p, i),
    )


def explode_prefixes(df, path: str, keep: list[str], alias: str = "tree_number", depth_alias: str | None = None):
    """One row per dotted prefix of ``path`` (trailing dots stripped), keeping
    the ``keep`` columns. Uses ``posexplode`` over the split path and
    ``substring_index``, so the whole step runs in generated code."""
    stripped = strip_trailing_dots(path)
    parts = df.select(*keep, stripped.alias("_p"), F.posexplode(F.split(stripped, r"\.", -1)).alias("_i", "_s"))
    cols = [*keep, _prefix(F.col("_p"), F.col("_i") + 1).alias(alias)]
    if depth_alias:
        cols.append((F.col("_i") + 1).cast("int").alias(depth_alias))
    return parts.select(*cols)


def ancestors_with_steps(path: Column | str) -> Column:
    """Array of ``struct(ancestor, steps)`` from the path itself (steps 0) up to its root.

    ``path`` must already be stripped of trailing dots.
    """
    p = _col(path)
    depth = path_depth(p)
    return F.transform(
        F.sequence(F.lit(0), depth - 1),
        lambda s: F.struct(
            _prefix(p, depth - s).alias("ancestor"),
            s.alias("steps"),
        ),
    )


def parent_path(path: Column | str) -> Column:
    """The path without its last segment; null for a root."""
    p = _col(path)
    d = path_depth(p)
    return F.when(d > 1, _prefix(p, d - 1))


def top_segment(path: Column | str) -> Column:
    """The root (first segment) of a path."""
    return F.substring_index(_col(path), ".", 1)


def is_strictly_under(path: Column | str, root: str) -> Column:
    """True for strict descendants of ``root``: the root itself and look-alikes
    such as ``A110`` for root ``A11`` are excluded."""
    return _col(path).startswith(root + ".")


def is_under_or_at(path: Column | str, root: str) -> Column:
    p = _col(path)
    return (p == F.lit(root)) | p.startswith(root + ".")

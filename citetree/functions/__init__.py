"""Column expressions over dotted hierarchy paths (all JVM-side, no UDFs)."""

from citetree.functions.paths import (
    ancestor_paths,
    ancestors_with_steps,
    is_strictly_under,
    is_under_or_at,
    path_depth,
    parent_path,
    strip_trailing_dots,
    top_segment,
)

__all__ = [
    "ancestor_paths",
    "ancestors_with_steps",
    "is_strictly_under",
    "is_under_or_at",
    "path_depth",
    "parent_path",
    "strip_trailing_dots",
    "top_segment",
]

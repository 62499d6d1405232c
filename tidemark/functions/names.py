"""Header normalisation for delivered files."""

from __future__ import annotations


def clean_column(name: str) -> str:
    """Safe lower-case column name.

    ASCII letters and digits stay, a superscript three counts as 3, and whatever
    stands between them becomes one underscore.  A name that began with an
    underscore (a lineage column) keeps one.  CamelCase is not split.
    """
    kept = (c if c.isascii() and c.isalnum() else " " for c in name.replace("³", "3"))
    words = "".join(kept).lower().split()
    return "_" * name.startswith("_") + "_".join(words)


def clean_columns(names: list[str]) -> list[str]:
    """Clean every name and fail when two of them collide."""
    cleaned = [clean_column(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}"
            )
        seen[new] = raw
    return cleaned

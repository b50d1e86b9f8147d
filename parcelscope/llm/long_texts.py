"""Whole texts in parts of bounded size, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import regex

PART_CHARS = 1_000_000
# Enough to work on at once where arrays of several times the text's size are needed.
FEW_CHARS = 200_000
_SPACE = regex.compile(r"[ \t\n\r]")


def in_parts(
    texts: Iterable[str | None], limit: int = PART_CHARS, together: int = PART_CHARS
) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of about ``together`` characters: (row numbers, parts of their texts).

    A text above ``limit`` characters is cut before white space, its parts in
    order, so that whatever works word by word sees every word whole.  Null texts
    are left out.
    """
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        at = 0
        while text is not None and (at < len(text) or at == 0):
            end = len(text)
            if end - at > limit and (cut := _SPACE.search(text, at + limit)):
                end = cut.start()
            rows.append(row)
            parts.append(text if end - at == len(text) else text[at:end])
            size += end - at
            at = max(end, 1)
            if size >= together:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts

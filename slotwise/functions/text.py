"""Text expressions that stay inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the ASCII separators that Python's str.strip also removes.
_WS = r"[\p{IsWhite_Space}\x1c-\x1f]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode included (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def normalized_action(col: Column) -> Column:
    """Request verbs compare after stripping and lower-casing."""
    return F.lower(strip_ws(col))


def like_pattern(text: str) -> str:
    """Turn user search text into the LIKE pattern ``%text%``.

    ``%`` and ``_`` typed by the user stay wildcards, as the text is not
    escaped. A backslash before ``%``, ``_`` or a backslash escapes it; a
    backslash before any other character is dropped, so that character
    matches literally.
    """
    pattern = "%" + text + "%"
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            nxt = pattern[i + 1] if i + 1 < len(pattern) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
                i += 2
            else:
                i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def python_strip(text: str | None) -> str:
    return (text or "").strip()

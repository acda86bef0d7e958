"""Find pattern matches and their code-point positions with built-in functions.

Spark returns the matched strings but not where they stand. Splitting the
same text by the same pattern gives the pieces between the matches, so the
running total of piece and match lengths gives each match's start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 512
SPAN = "struct<start:int,end:int,value:string>"


def place(text: Column, matches: Column, pattern: str) -> Column:
    """Array of (start, end, value) for ``matches``, which ``pattern`` found in ``text``. End is exclusive.

    Appending to an array copies it, so spans gather in blocks of 512. A text
    with 100,000 matches stays cheap.
    """
    none, no_blocks = F.expr(f"cast(array() as array<{SPAN}>)"), F.expr(f"cast(array() as array<array<{SPAN}>>)")
    steps = F.zip_with(
        F.split(text, pattern, -1), matches, lambda p, m: F.struct(F.length(p).alias("gap"), m.alias("value"))
    )

    def step(acc: Column, s: Column) -> Column:
        start = acc["at"] + s["gap"]
        end = start + F.coalesce(F.length(s["value"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), s["value"].alias("value")))
        full = s["value"].isNotNull() & (F.size(acc["open"]) >= BLOCK)
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat(acc["blocks"], F.array(acc["open"]))).otherwise(acc["blocks"]).alias("blocks"),
            F.when(s["value"].isNull(), acc["open"])
            .when(full, span)
            .otherwise(F.concat(acc["open"], span))
            .alias("open"),
        )

    start = F.struct(F.lit(0).alias("at"), no_blocks.alias("blocks"), none.alias("open"))
    placed = F.aggregate(steps, start, step, lambda acc: F.flatten(F.concat(acc["blocks"], F.array(acc["open"]))))
    return F.when(F.size(matches) > 0, placed).otherwise(none)


def all_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def labelled(found: Sequence[tuple[str, Column]]) -> Column:
    """One array of (start, order, kind, end) over several kinds, sorted by start, then by the order given."""
    return F.sort_array(F.concat(*[F.transform(spans, _label(rank, kind)) for rank, (kind, spans) in enumerate(found)]))


def _label(rank: int, kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
    )


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def mask(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in brackets; a span that starts inside the one before it is left out.

    ``spans`` are sorted by start, as ``labelled`` returns them.
    """
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc: Column, s: Column) -> Column:
        inside = s["start"] < acc["at"]
        return F.struct(
            F.when(inside, acc["out"])
            .otherwise(
                F.concat(acc["out"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]"))
            )
            .alias("out"),
            F.when(inside, F.greatest(acc["at"], s["end"])).otherwise(s["end"]).alias("at"),
        )

    return F.aggregate(
        spans, state, step, lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1, F.length(text)))
    )

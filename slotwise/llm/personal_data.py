"""Find and remove personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Removing those alone may not protect anybody: a rare name or code in the same
text can tell who is meant. How much a term tells about a protected value is
measured over the corpus as pointwise mutual information,

    pmi = log2(n * n_both / (n_value * n_term)),

where the counts are whole documents. A value carries log2(n / n_value) bits in
all. A term that reveals at least a set share of those bits is disclosed, and
every place where it stands in a text with that value is marked. When
a text is sanitised, terms that reveal everything are removed, and the others
are replaced by the general word for their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import spans as S
from slotwise.llm.tables import read_table, saved

# Possessive repeats and the look-behinds keep long runs linear; they match what the plain patterns match.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{N}_]{4,}+"
EVERYTHING = 0.999  # share of the bits from which a term counts as telling all


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Without leading zeros, a part above 255 has over three digits or is a larger number.
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _is_valid(kind, span["value"])


def find_protected(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id, _text_key`` and one array of (start, end, value) per kind; ``_values`` and ``_text`` of texts that hold any."""
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    # Most texts lack an @, a + or a digit; they skip the pattern.
    hint = {"email": "@", "phone": "+"}
    none = F.expr("cast(array() as array<string>)")
    found = rows.select(
        "*",
        *[
            (
                F.when(F.contains("_text", F.lit(hint[kind])), S.all_matches(F.col("_text"), p)).otherwise(none)
                if kind in hint
                else S.all_matches(F.col("_text"), p)
            ).alias(f"_m_{kind}")
            for kind, p in PATTERNS.items()
        ],
    )
    placed = found.select(
        "_id", "_text", *[S.place(F.col("_text"), F.col(f"_m_{kind}"), p).alias(f"_p_{kind}") for kind, p in PATTERNS.items()]
    )
    valid = placed.select(
        "_id", "_text", *[F.filter(f"_p_{kind}", _valid(kind)).alias(kind) for kind in PATTERNS]
    )

    entities = F.array_distinct(F.transform(F.concat(*PATTERNS), lambda s: F.xxhash64(F.lower(s["value"]))))
    return valid.select(
        "_id",
        F.xxhash64("_text").alias("_text_key"),
        *PATTERNS,
        entities.alias("_values"),
        F.when(F.size(F.concat(*PATTERNS)) > 0, F.col("_text")).alias("_text"),
    )


def terms_of(text: Column) -> Column:
    """The distinct terms of a text, in lower case."""
    return F.array_distinct(F.transform(S.all_matches(text, TERM), lambda t: F.lower(t)))


def meetings(found: DataFrame, min_documents: int) -> DataFrame:
    """One row per text, protected value and term in it, with the rows and documents that have the text.

    A value in fewer than ``min_documents`` documents cannot meet a term in as
    many, so its texts are not split into terms.
    """
    held = found.where(F.size("_values") > 0)
    texts = (
        held.groupBy("_id", "_text_key")
        .agg(F.count("*").alias("_rows"), F.first("_values").alias("_values"))
        .groupBy("_text_key")
        .agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_documents"), F.first("_values").alias("_values"))
    )
    each = saved(texts.select("_text_key", "_rows", "_documents", F.explode("_values").alias("_entity")), "value-texts")
    values = (
        each.groupBy("_entity")
        .agg(F.sum("_rows").alias("_n_value"), F.sum("_documents").alias("_held"))
        .where(F.col("_held") >= min_documents)
        .drop("_held")
    )
    each = each.join(saved(values, "shared-values"), "_entity")
    terms = held.select("_text_key", "_text").dropDuplicates(["_text_key"])
    terms = terms.join(each.select("_text_key").distinct(), "_text_key", "left_semi").select("_text_key", terms_of(F.col("_text")).alias("_t"))
    return each.join(terms, "_text_key").select(*each.columns, F.explode("_t").alias("_term"))


def disclosing_terms(
    docs: DataFrame, found: DataFrame, met: DataFrame, text_col: str, threshold: float, min_documents: int
) -> DataFrame:
    """``_entity, _term, _share``: terms that reveal at least ``threshold`` of an entity's bits.

    A pair must meet in ``min_documents`` documents; one meeting is no evidence.
    """
    pairs = (
        met.groupBy("_entity", "_term")
        .agg(F.sum("_rows").alias("_both"), F.sum("_documents").alias("_documents"), F.max("_n_value").alias("_n_value"))
        .where(F.col("_documents") >= min_documents)
    )
    wanted = pairs.select("_term").distinct()
    # Every term of every document is counted; the counts are summed on the map side first.
    frequency = (
        docs.select(F.explode(terms_of(F.col(text_col))).alias("_term"))
        .groupBy("_term")
        .agg(F.count("*").alias("_n_term"))
        .join(wanted, "_term", "left_semi")
    )
    size = found.agg(F.count("*").alias("_n"))
    share = F.log2(F.col("_n") * F.col("_both") / (F.col("_n_value") * F.col("_n_term"))) / F.log2(F.col("_n") / F.col("_n_value"))
    return (
        pairs.join(frequency, "_term")
        .crossJoin(F.broadcast(size))  # one row
        .where(F.col("_n") > F.col("_n_value"))
        .select("_entity", "_term", share.alias("_share"))
        .where(F.col("_share") >= threshold)
    )


def places(found: DataFrame, met: DataFrame, disclosed: DataFrame) -> DataFrame:
    """``_k, _terms``: for each text, every place of the terms that disclose one of its values."""
    told = met.join(disclosed, ["_entity", "_term"]).groupBy("_text_key", "_term").agg(F.max("_share").alias("_share"))
    told = saved(told, "told-terms")
    texts = found.where(F.col("_text").isNotNull()).select("_text_key", "_text").dropDuplicates(["_text_key"])
    texts = texts.join(told.select("_text_key").distinct(), "_text_key", "left_semi")
    spots = texts.withColumn("_m", S.all_matches(F.col("_text"), TERM)).select(
        "_text_key", F.explode(S.place(F.col("_text"), F.col("_m"), TERM)).alias("_t")
    )
    return (
        spots.select("_text_key", F.lower("_t.value").alias("_term"), F.col("_t.start").alias("start"), F.col("_t.end").alias("end"))
        .join(told, ["_text_key", "_term"])
        .groupBy(F.col("_text_key").alias("_k"))
        .agg(F.collect_list(F.struct("start", "end", "_share")).alias("_terms"))
    )


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    min_documents: int = 3,
) -> DataFrame:
    """Spans of personal data and of the terms that disclose it.

    Returns, for every row, ``doc_id, n_email, n_ip, n_card, n_phone,
    base_sha256, spans`` and the typed array ``found`` of (start, rank, kind,
    end). Positions are code points from 0; the end is exclusive. Kind ``term``
    marks a disclosed term that may be generalised, ``reveals`` one that
    occurs only with its value; both are marked wherever they stand in a text
    with the value. A null text counts as empty, a repeated row is
    reported each time, and an empty table gives an empty result. Other columns
    are ignored.
    """
    found = saved(find_protected(docs, id_col, text_col), "protected-values")
    met = meetings(found, min_documents)
    disclosed = saved(disclosing_terms(docs, found, met, text_col, threshold, min_documents), "disclosing-terms")
    terms = saved(places(found, met, disclosed), "term-places")
    rows = found.drop("_text").join(terms, F.col("_text_key") == F.col("_k"), "left")
    # A term inside a value goes with the value.
    inside = lambda t: F.exists(F.concat(*PATTERNS), lambda v: (v["start"] <= t["start"]) & (t["end"] <= v["end"]))
    rows = rows.withColumn("_terms", F.filter("_terms", lambda t: ~inside(t)))
    known = [(kind, F.col(kind)) for kind in PATTERNS]

    def told(all_of_it: bool) -> Column:
        part = F.filter("_terms", lambda t: (t["_share"] >= EVERYTHING) == F.lit(all_of_it))
        return F.coalesce(part, F.expr("cast(array() as array<struct<start:int,end:int,_share:double>>)"))

    rows = rows.withColumn("_base", S.labelled(known)).withColumn(
        "found", S.labelled([*known, ("term", told(False)), ("reveals", told(True))])
    )
    return rows.select(
        F.col("_id").alias("doc_id"),
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(S.joined(F.col("_base")).cast("binary"), 256).alias("base_sha256"),
        S.joined(F.col("found")).alias("spans"),
        "found",
        F.col("_text_key").alias("text_key"),
    )


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every span replaced: values and general terms by their kind, revealing terms by ``[reveals]``."""
    spans = (
        find_personal_data(docs, id_col, text_col, **options)
        .where(F.size("found") > 0)
        .select(F.col("doc_id").alias("_i"), F.col("text_key").alias("_k"), F.col("found").alias("_found"))
        .dropDuplicates(["_i", "_k"])
    )
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.join(spans, docs[id_col].eqNullSafe(F.col("_i")) & (F.xxhash64(text) == F.col("_k")), "left").select(
        *[
            F.when(F.col("_found").isNull(), docs[c]).otherwise(S.mask(docs[c], F.col("_found"))).alias(c) if c == text_col else docs[c]
            for c in docs.columns
        ]
    )


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, path, "documents")).drop("found", "text_key")

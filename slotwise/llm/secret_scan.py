"""Find secrets by pattern and by how random they look.

Patterns find named credentials, access-key ids and long hexadecimal runs. Any
other unbroken run of 20 or more key characters is tested for randomness.
Its encoding (hexadecimal, base32 or base64) gives each character a value,
and three tests ask whether the values could be drawn evenly and
independently: a chi-squared test over four parts of the alphabet, a runs
test about the middle of the alphabet, and the lag-one serial correlation.
Their sum gives one p-value.

Keys made by a random generator have even p-values; ordinary words pile up
near 0. In each class of encoding and length, the upper half of the p-values
therefore tells how many random runs there are, and the smallest cut is
chosen that keeps the expected share of ordinary runs under ``max_false``. Short
runs, where the tests tell less, get a stricter cut than long ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm import spans as S
from slotwise.llm.tables import read_table, saved

PATTERNS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
# Only a run that starts after another character is tried, so long runs stay linear. That may be the "=" of NAME=key.
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*+"
VALUE = r"[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$"

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BINS = 50


def _encoding(value: Column) -> Column:
    return (
        F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), "hex").when(value.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64")
    )


def _upper_tail(x: Column) -> Column:
    """P(chi-squared with 5 degrees of freedom > x), with a rational fit of erfc (error under 2e-7)."""
    z = F.sqrt(x / 2)
    t = 1 / (1 + 0.3275911 * z)
    fit = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.least(F.lit(1.0), F.exp(-x / 2) * (fit + F.sqrt(x * (2 / math.pi)) * (1 + x / 3)))


def _spelled(s: Column) -> Column:
    """A run without its padding, in one spelling of its alphabet, and the encoding it seems to have."""
    core = F.regexp_replace(F.regexp_replace(s["value"], "=+$", ""), "[_-]", "+")
    return F.struct(s["start"].alias("start"), s["end"].alias("end"), core.alias("core"), _encoding(core).alias("encoding"))


def _coded(s: Column) -> Column:
    """The place of each character in the alphabet."""
    hexadecimal, base32 = s["encoding"] == "hex", s["encoding"] == "base32"
    alphabet = F.when(hexadecimal, ALPHABETS["hex"]).when(base32, ALPHABETS["base32"]).otherwise(ALPHABETS["base64"])
    letters = F.filter(F.split(F.when(hexadecimal, F.lower(s["core"])).otherwise(s["core"]), ""), lambda c: c != "")
    return F.struct(
        s["start"].alias("start"),
        s["end"].alias("end"),
        s["encoding"].alias("encoding"),
        F.when(hexadecimal, 16.0).when(base32, 32.0).otherwise(64.0).alias("size"),
        F.transform(letters, lambda c: F.instr(alphabet, c) - 1.0).alias("values"),
    )


def _tests(coded: Column) -> Column:
    """The p-value of the three tests together; ``coded`` has size and values."""
    size, v = coded["size"], coded["values"]
    n = F.size(v).cast("double")
    parts = F.transform(v, lambda x: F.floor(x * 4 / size))
    quarter = [n - F.size(F.array_remove(parts, q)) for q in range(4)]
    chi = sum((c * c for c in quarter[1:]), quarter[0] * quarter[0]) * 4 / n - n
    pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    turns = F.size(F.filter(pairs, lambda p: (p["a"] * 2 >= size) != (p["b"] * 2 >= size)))
    middle = (size - 1) / 2
    runs = F.pow(turns - (n - 1) / 2, F.lit(2)) / ((n - 1) / 4)
    product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
    serial = F.pow(product / ((size * size - 1) / 12), F.lit(2)) / (n - 1)
    return _upper_tail(chi + runs + serial)


def choose_cuts(tokens: DataFrame, max_false: float) -> DataFrame:
    """``_class, _cut``: the smallest p-value from which runs of a class count as random.

    At most ``BINS`` rows for each class of encoding and length are compared.
    """
    upward = Window.partitionBy("_class").orderBy(F.col("_bin").desc())
    every = Window.partitionBy("_class")
    bins = tokens.groupBy("_class", "_bin").agg(F.count("*").alias("_n"))
    random = 2 * F.sum(F.when(F.col("_bin") * 2 >= BINS, F.col("_n")).otherwise(0)).over(every)
    expected = random * (1 - F.col("_bin") / BINS)
    above = F.sum("_n").over(upward)
    return (
        bins.withColumn("_false", 1 - expected / above)
        .where(F.col("_false") <= max_false)
        .groupBy("_class")
        .agg((F.min("_bin")).alias("_cut"))
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_false: float = 0.05) -> DataFrame:
    """Spans of secrets in every row.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` and the
    typed array ``found``. Kind ``random`` marks runs that only the randomness
    tests found. Positions are code points from 0; the end is exclusive. A null
    text counts as empty, a repeated row is reported each time, and an empty
    table gives an empty result. Other columns are ignored.
    """
    patterns = PATTERNS | {"random": RUN}
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    matched = rows.select("*", *[S.all_matches(F.col("_text"), p).alias(f"_m_{k}") for k, p in patterns.items()])
    placed = matched.select("_id", *[S.place(F.col("_text"), F.col(f"_m_{k}"), p).alias(k) for k, p in patterns.items()])
    long_value = lambda s: F.length(F.regexp_extract(s["value"], VALUE, 1)) >= 6
    placed = placed.withColumn("assign", F.filter("assign", long_value)).withColumn("random", F.transform(F.transform(F.transform("random", _spelled), _coded), _judged))
    found = saved(placed, "secret-candidates")

    token = found.select(F.explode("random").alias("t")).select(F.col("t.class").alias("_class"), F.col("t.bin").alias("_bin"))
    cuts = choose_cuts(token, max_false).agg(F.map_from_entries(F.collect_list(F.struct("_class", "_cut"))).alias("_cuts"))
    passed = F.filter("random", lambda t: F.coalesce(t["bin"] >= F.element_at("_cuts", t["class"]), F.lit(False)))
    # One row: a cut for each of a few dozen classes.
    rows = found.crossJoin(F.broadcast(cuts)).withColumn("random", passed)
    known = [(k, F.col(k)) for k in PATTERNS]
    rows = rows.withColumn("_base", S.labelled(known)).withColumn("found", S.labelled([*known, ("random", F.col("random"))]))
    return rows.select(
        F.col("_id").alias("doc_id"),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(S.joined(F.col("_base")).cast("binary"), 256).alias("base_sha256"),
        S.joined(F.col("found")).alias("spans"),
        "found",
    )


def _judged(s: Column) -> Column:
    length = F.least(F.floor(F.log2((s["end"] - s["start"]).cast("double")) * 2), F.lit(20))
    return F.struct(
        s["start"].alias("start"),
        s["end"].alias("end"),
        F.concat_ws("-", s["encoding"], length.cast("string")).alias("class"),
        F.least(F.floor(_tests(s) * BINS), F.lit(BINS - 1)).cast("int").alias("bin"),
    )


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, path, "documents")).drop("found")

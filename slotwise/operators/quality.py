"""Data-quality checks driven by the declared schema: column rules, unique keys and references.

Each check scans a table once and reports violations as rows, so a dashboard
or a quarantine can be built from them. A rule on a null value passes, as a
SQL ``CHECK`` does; null keys never collide and null references pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.reviews import eligibility
from slotwise.operators.schedule import overlap_count
from slotwise.plans.publish import publish_tables
from slotwise.schema import REFERENCES, RULES, STATUSES, TABLE_NAMES
from slotwise.session import use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables


def value_checks(table: str) -> list[tuple[str, Column]]:
    """The ``CHECK`` rules of a table as (column, condition that marks a violation)."""
    c = F.col
    checks = {
        "services": [("base_price", c("base_price") < 0), ("duration_min", ~c("duration_min").between(15, 480))],
        "salon_services": [("price", c("price") < 0)],
        "schedule_slots": [("end_ts", c("end_ts") <= c("start_ts"))],
        "appointments": [("status", ~c("status").isin(*STATUSES))],
        "reviews": [("rating", ~c("rating").between(1, 5))],
    }
    return checks.get(table, [])


def row_key(table: str) -> Column:
    """The id as digits; offerings are keyed by ``salon_id/service_id``."""
    if table == "salon_services":
        return F.concat(F.col("salon_id").cast("string"), F.lit("/"), F.col("service_id").cast("string"))
    return F.col("id").cast("string")


def broken_rules(df: DataFrame, table: str) -> Column:
    """Array of the rule names a row breaks (empty when it breaks none)."""
    rules = RULES[table]
    marks = [F.when(F.col(col).isNull(), F.lit(f"required:{col}")) for col in df.columns if col not in rules.optional]
    marks += [F.when(F.length(col) > n, F.lit(f"length:{col}")) for col, n in rules.lengths.items()]
    marks += [F.when(cond, F.lit(f"check:{col}")) for col, cond in value_checks(table)]
    return F.array_compact(F.array(*marks))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_violations(t: Tables) -> DataFrame:
    """(table_name, row_key, rule) for every row and rule it breaks, across all tables."""
    parts = []
    for table in TABLE_NAMES:
        df = t[table]
        parts.append(
            df.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.explode(broken_rules(df, table)).alias("rule"))
        )
    return _union(parts)


def check_column_values(spark: SparkSession, path: str) -> DataFrame:
    """Every row that breaks a required-column, text-length or value rule."""
    use_utc(spark)
    return column_violations(load_tables(spark, path))


def unique_violations(t: Tables) -> DataFrame:
    """(table_name, key_name, key_value, rows) for key values held by two or more rows."""
    parts = []
    for table in TABLE_NAMES:
        for key in RULES[table].unique:
            df = t[table].where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
            parts.append(
                df.groupBy(*key)
                .agg(F.count("*").alias("rows"))
                .where(F.col("rows") > 1)
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit("+".join(key)).alias("key_name"),
                    F.concat_ws("/", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                    "rows",
                )
            )
    return _union(parts)


def check_unique_keys(spark: SparkSession, path: str) -> DataFrame:
    """Primary and unique key values that occur in more than one row."""
    use_utc(spark)
    return unique_violations(load_tables(spark, path))


def reference_violations(t: Tables) -> DataFrame:
    """(table_name, column, row_key, missing) for non-null references with no parent row."""
    parts = []
    for child, column, parent in REFERENCES:
        parents = t[parent].select(F.col("id").cast("bigint").alias("_pid"))
        rows = t[child].where(F.col(column).isNotNull())
        orphans = rows.join(parents, F.col(column).cast("bigint") == F.col("_pid"), "left_anti")
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column"),
                row_key(child).alias("row_key"),
                F.col(column).cast("bigint").alias("missing"),
            )
        )
    return _union(parts)


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """Every row whose reference names a parent row that does not exist."""
    use_utc(spark)
    return reference_violations(load_tables(spark, path))


def integrity_counts(t: Tables) -> DataFrame:
    """Violation counts per check and table, for a data-quality dashboard."""

    def counted(df: DataFrame, check: str) -> DataFrame:
        return df.groupBy("table_name").agg(F.count("*").alias("violations")).select(
            F.lit(check).alias("check_name"), "table_name", "violations"
        )

    overlaps = overlap_count(t.slots).where("pairs > 0").select(
        F.lit("overlaps").alias("check_name"), F.lit("schedule_slots").alias("table_name"), F.col("pairs").alias("violations")
    )
    bad_reviews = eligibility(t).where(~F.col("eligible")).select(F.lit("reviews").alias("table_name"))
    return _union(
        [
            counted(column_violations(t), "values"),
            counted(unique_violations(t), "unique"),
            counted(reference_violations(t), "references"),
            overlaps,
            counted(bad_reviews, "review_visits"),
        ]
    )


def integrity_summary(spark: SparkSession, path: str) -> DataFrame:
    """One table of violation counts across all integrity checks."""
    use_utc(spark)
    return integrity_counts(load_tables(spark, path))


def load_booking_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the nine tables under their schemas, write accepted rows and a quarantine, and count per rule.

    Accepted rows are written unchanged; quarantined rows carry the array of
    rules they break. Counts are read back from what was written.
    """
    use_utc(spark)
    t = load_tables(spark, path)
    out = (out or work_dir(spark, "load_booking_tables")).rstrip("/")
    frames = {}
    for table in TABLE_NAMES:
        df = t[table]
        tagged = df.withColumn("rules", broken_rules(df, table))
        frames[table] = tagged.where(F.size("rules") == 0).drop("rules")
        frames[f"quarantine_{table}"] = tagged.where(F.size("rules") > 0)
    publish_tables(spark, frames, out)
    counts = []
    for table in TABLE_NAMES:
        accepted = spark.read.parquet(f"{out}/{table}.parquet")
        quarantined = spark.read.parquet(f"{out}/quarantine_{table}.parquet")
        counts.append(
            accepted.agg(F.count("*").alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit("accepted").alias("rule"), "rows"
            )
        )
        counts.append(
            quarantined.select(F.explode("rules").alias("rule"))
            .groupBy("rule")
            .agg(F.count("*").alias("rows"))
            .select(F.lit(table).alias("table_name"), "rule", "rows")
        )
    return _union(counts)


def _sql_checks(table: str) -> list[tuple[str, str]]:
    statuses = ", ".join(f"'{x}'" for x in STATUSES)
    checks = {
        "services": [("base_price", "base_price < 0"), ("duration_min", "duration_min NOT BETWEEN 15 AND 480")],
        "salon_services": [("price", "price < 0")],
        "schedule_slots": [("end_ts", "end_ts <= start_ts")],
        "appointments": [("status", f"status NOT IN ({statuses})")],
        "reviews": [("rating", "rating NOT BETWEEN 1 AND 5")],
    }
    return checks.get(table, [])


def _sql_key(table: str) -> str:
    return "salon_id::VARCHAR || '/' || service_id::VARCHAR" if table == "salon_services" else "id::VARCHAR"


def _column_values_sql() -> str:
    from slotwise.schema import SCHEMAS

    parts = []
    for table in TABLE_NAMES:
        rules = RULES[table]
        conds = [(f"required:{c}", f"{c} IS NULL") for c in SCHEMAS[table].fieldNames() if c not in rules.optional]
        conds += [(f"length:{c}", f"length({c}) > {n}") for c, n in rules.lengths.items()]
        conds += [(f"check:{c}", cond) for c, cond in _sql_checks(table)]
        for name, cond in conds:
            parts.append(f"SELECT '{table}' AS table_name, {_sql_key(table)} AS row_key, '{name}' AS rule FROM {table} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


def _unique_keys_sql() -> str:
    parts = []
    for table in TABLE_NAMES:
        for key in RULES[table].unique:
            cols = ", ".join(key)
            value = " || '/' || ".join(f"{k}::VARCHAR" for k in key)
            nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
            parts.append(
                f"SELECT '{table}' AS table_name, '{'+'.join(key)}' AS key_name, {value} AS key_value, count(*) AS rows "
                f"FROM {table} WHERE {nn} GROUP BY {cols} HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for child, column, parent in REFERENCES:
        parts.append(
            f"SELECT '{child}' AS table_name, '{column}' AS column, {_sql_key(child)} AS row_key, {column}::BIGINT AS missing "
            f"FROM {child} c WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMN_VALUES_SQL = _column_values_sql()
CHECK_UNIQUE_KEYS_SQL = _unique_keys_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

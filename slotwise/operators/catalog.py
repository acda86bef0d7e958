"""The service catalog: offerings with effective prices, search, price lists and pick lists.

An offering is a ``salon_services`` row. Its effective price is the offering's
own price, or the service's base price when the offering has none; 0.00 is a
real price. Offerings whose salon or service is unknown drop out of every
catalog view, and a pair stored twice appears twice.

Dimension joins are left to the optimizer: ``salons`` and ``services`` are
broadcast by Spark (and by AQE at run time) only while their measured size is
under the broadcast threshold, and are shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.render import money_text, nonempty, rouble_text, text_or_empty
from slotwise.functions.text import like_pattern, python_strip
from slotwise.schema import MONEY
from slotwise.session import ensure_checkpoint_dir, use_utc, work_dir
from slotwise.sources.tables import Tables, load_tables

CATALOG_ORDER = ("city", "salon_name", "service_name", "salon_id", "service_id")


def in_order(rows: DataFrame, columns: Sequence[str], collation: str | None) -> DataFrame:
    """Sort by the columns: text by code point, or alphabetically under a collation such as ``ru``."""
    text = {name for name, kind in rows.dtypes if kind == "string"} if collation else set()
    return rows.orderBy(*[F.collate(c, collation) if c in text else F.col(c) for c in columns])


def priced_offerings(t: Tables) -> DataFrame:
    """Offerings of known salons and services with their effective price and descriptive columns."""
    o = t.offerings.alias("o")
    s = t.salons.select(F.col("id").alias("s_id"), F.col("name").alias("salon_name"), "city")
    v = t.services.select(
        F.col("id").alias("v_id"),
        F.col("name").alias("service_name"),
        "base_price",
        "duration_min",
    )
    return (
        o.join(s, F.col("o.salon_id") == F.col("s_id"))
        .join(v, F.col("o.service_id") == F.col("v_id"))
        .select(
            "service_name",
            "salon_name",
            "city",
            F.coalesce(F.col("o.price"), F.col("base_price")).cast(MONEY).alias("price"),
            F.col("o.salon_id").alias("salon_id"),
            F.col("o.service_id").alias("service_id"),
            "duration_min",
            "base_price",
        )
    )


def _catalog_columns(df: DataFrame) -> DataFrame:
    return df.select("service_name", "salon_name", "city", "price", "salon_id", "service_id")


def filter_by_city(catalog: DataFrame, city: str | None) -> DataFrame:
    """Exact, case- and space-sensitive city match; null or empty means every city."""
    if city is None or city == "":
        return catalog
    return catalog.where(F.col("city") == F.lit(city))


def search_catalog(catalog: DataFrame, text: str | None) -> DataFrame:
    """Case-insensitive wildcard search over service and salon names; blank text filters nothing."""
    stripped = python_strip(text)
    if not stripped:
        return catalog
    pattern = like_pattern(stripped)
    return catalog.where(F.col("service_name").ilike(pattern) | F.col("salon_name").ilike(pattern))


def refine_catalog(catalog: DataFrame, min_price=None, max_price=None, service_id: int | None = None) -> DataFrame:
    """Inclusive bounds on the effective price and an optional service."""
    if min_price is not None:
        catalog = catalog.where(F.col("price") >= F.lit(str(min_price)).cast(MONEY))
    if max_price is not None:
        catalog = catalog.where(F.col("price") <= F.lit(str(max_price)).cast(MONEY))
    if service_id is not None:
        catalog = catalog.where(F.col("service_id") == F.lit(service_id))
    return catalog


def catalog_listing(spark: SparkSession, path: str, collation: str | None = None) -> DataFrame:
    """Every offering with salon, city and effective price, in catalog order."""
    use_utc(spark)
    return in_order(_catalog_columns(priced_offerings(load_tables(spark, path))), CATALOG_ORDER, collation)


CATALOG_LISTING_SQL = """
SELECT v.name AS service_name, s.name AS salon_name, s.city,
       COALESCE(o.price, v.base_price) AS price, o.salon_id, o.service_id
FROM salon_services o JOIN salons s ON s.id = o.salon_id JOIN services v ON v.id = o.service_id
ORDER BY city, salon_name, service_name, salon_id, service_id
"""


def catalog_browse(spark: SparkSession, path: str, city: str | None = "Северград", text: str | None = "масс") -> DataFrame:
    """The catalog narrowed by exact city and by a wildcard name search."""
    use_utc(spark)
    catalog = _catalog_columns(priced_offerings(load_tables(spark, path)))
    return search_catalog(filter_by_city(catalog, city), text).orderBy(*CATALOG_ORDER)


CATALOG_BROWSE_SQL = """
SELECT v.name AS service_name, s.name AS salon_name, s.city,
       COALESCE(o.price, v.base_price) AS price, o.salon_id, o.service_id
FROM salon_services o JOIN salons s ON s.id = o.salon_id JOIN services v ON v.id = o.service_id
WHERE s.city = 'Северград'
  AND (lower(v.name) LIKE '%масс%' OR lower(s.name) LIKE '%масс%')
ORDER BY city, salon_name, service_name, salon_id, service_id
"""


def catalog_price_filter(
    spark: SparkSession, path: str, min_price="1000.00", max_price="5000.00", service_id: int | None = None
) -> DataFrame:
    """The catalog narrowed to an inclusive effective-price range and optionally one service."""
    use_utc(spark)
    catalog = _catalog_columns(priced_offerings(load_tables(spark, path)))
    return refine_catalog(catalog, min_price, max_price, service_id).orderBy(*CATALOG_ORDER)


CATALOG_PRICE_FILTER_SQL = """
SELECT * FROM (
  SELECT v.name AS service_name, s.name AS salon_name, s.city,
         COALESCE(o.price, v.base_price) AS price, o.salon_id, o.service_id
  FROM salon_services o JOIN salons s ON s.id = o.salon_id JOIN services v ON v.id = o.service_id)
WHERE price >= 1000.00 AND price <= 5000.00
ORDER BY city, salon_name, service_name, salon_id, service_id
"""


def salon_price_list(spark: SparkSession, path: str, collation: str | None = None) -> DataFrame:
    """Every salon's offerings with duration, effective price and display label."""
    use_utc(spark)
    p = priced_offerings(load_tables(spark, path))
    name, city = F.col("salon_name"), F.col("city")
    label = F.when(city.isNull() | (city == "") | (F.instr(name, city) > 0), name).otherwise(
        F.concat(name, F.lit(" ("), city, F.lit(")"))
    )
    prices = p.select(
        "salon_id",
        "salon_name",
        "city",
        "service_id",
        "service_name",
        "duration_min",
        "price",
        label.alias("salon_label"),
    )
    return in_order(prices, ["salon_name", "service_name", "salon_id", "service_id"], collation)


SALON_PRICE_LIST_SQL = """
SELECT o.salon_id, s.name AS salon_name, s.city, o.service_id, v.name AS service_name, v.duration_min,
       COALESCE(o.price, v.base_price) AS price,
       CASE WHEN s.city IS NULL OR s.city = '' OR strpos(s.name, s.city) > 0 THEN s.name
            ELSE s.name || ' (' || s.city || ')' END AS salon_label
FROM salon_services o JOIN salons s ON s.id = o.salon_id JOIN services v ON v.id = o.service_id
ORDER BY salon_name, service_name, salon_id, service_id
"""


def missing_services(t: Tables, salon_ids: Iterable[int | None]) -> DataFrame:
    """For each requested salon, the services it does not offer yet.

    The requested ids are a short caller-supplied list, so each service row is
    expanded to one row per requested salon (no join), and offered pairs are
    removed with an anti join on both keys. A null id gives no rows.
    """
    ids = sorted({int(i) for i in salon_ids if i is not None})
    if not ids:
        return t.services.sparkSession.createDataFrame(
            [], "salon_id bigint, service_id bigint, service_name string, duration_min int, base_price decimal(10,2)"
        )
    wanted = t.services.select(
        F.explode(F.array(*[F.lit(i).cast("bigint") for i in ids])).alias("salon_id"),
        F.col("id").alias("service_id"),
        F.col("name").alias("service_name"),
        "duration_min",
        "base_price",
    )
    offered = t.offerings.where(F.col("salon_id").isin(ids)).select("salon_id", "service_id")
    return wanted.join(offered, ["salon_id", "service_id"], "left_anti")


def services_not_offered(
    spark: SparkSession, path: str, salon_ids: Iterable[int | None] = (1,), collation: str | None = None
) -> DataFrame:
    """The add-offering pick list of each requested salon."""
    use_utc(spark)
    return in_order(missing_services(load_tables(spark, path), salon_ids), ["salon_id", "service_name", "service_id"], collation)


SERVICES_NOT_OFFERED_SQL = """
SELECT 1::BIGINT AS salon_id, v.id AS service_id, v.name AS service_name, v.duration_min, v.base_price
FROM services v
WHERE NOT EXISTS (SELECT 1 FROM salon_services o WHERE o.salon_id = 1 AND o.service_id = v.id)
ORDER BY salon_id, service_name, service_id
"""


def offering_gap_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per salon, distinct services offered and services not offered yet."""
    use_utc(spark)
    t = load_tables(spark, path)
    known = t.offerings.join(t.services.select(F.col("id").alias("service_id")), "service_id", "left_semi")
    offered = known.groupBy("salon_id").agg(F.countDistinct("service_id").alias("offered"))
    total = t.services.select(F.count("*")).scalar()
    return (
        t.salons.select(F.col("id").alias("salon_id"))
        .join(offered, "salon_id", "left")
        .select("salon_id", F.coalesce("offered", F.lit(0)).cast("bigint").alias("offered"))
        .withColumn("not_offered", (total - F.col("offered")).cast("bigint"))
    )


OFFERING_GAP_COUNTS_SQL = """
SELECT s.id AS salon_id, COALESCE(c.offered, 0) AS offered,
       (SELECT count(*) FROM services) - COALESCE(c.offered, 0) AS not_offered
FROM salons s LEFT JOIN (
  SELECT o.salon_id, count(DISTINCT o.service_id) AS offered
  FROM salon_services o WHERE o.service_id IN (SELECT id FROM services) GROUP BY o.salon_id) c
ON c.salon_id = s.id
"""


def city_list(spark: SparkSession, path: str, collation: str | None = None) -> DataFrame:
    """Distinct non-empty cities as stored, sorted."""
    use_utc(spark)
    salons = load_tables(spark, path).salons
    return in_order(salons.where(F.col("city") != "").select("city").distinct(), ["city"], collation)


CITY_LIST_SQL = "SELECT DISTINCT city FROM salons WHERE city <> '' ORDER BY city"


def salon_directory(spark: SparkSession, path: str, collation: str | None = None) -> DataFrame:
    """Salons with a label that appends any non-empty city, ordered by name then id."""
    use_utc(spark)
    salons = load_tables(spark, path).salons
    label = F.when(F.col("city").isNull() | (F.col("city") == ""), F.col("name")).otherwise(
        F.concat("name", F.lit(" ("), "city", F.lit(")"))
    )
    return in_order(salons.select("id", "name", "city", label.alias("label")), ["name", "id"], collation)


SALON_DIRECTORY_SQL = """
SELECT id, name, city,
       CASE WHEN city IS NULL OR city = '' THEN name ELSE name || ' (' || city || ')' END AS label
FROM salons ORDER BY name, id
"""


def service_option_lines(spark: SparkSession, path: str) -> DataFrame:
    """One pick-list line per service: name, duration and base price joined by dashes."""
    use_utc(spark)
    services = load_tables(spark, path).services
    name = F.coalesce(nonempty(F.col("name")), F.lit("Услуга"))
    duration = F.when(F.col("duration_min") != 0, F.concat(F.col("duration_min").cast("string"), F.lit(" мин")))
    price = F.when(F.col("base_price").isNotNull(), rouble_text(F.col("base_price")))
    return services.select(F.col("id").alias("service_id"), F.concat_ws(" — ", name, duration, price).alias("line"))


SERVICE_OPTION_LINES_SQL = """
SELECT id AS service_id,
       concat_ws(' — ', CASE WHEN name IS NULL OR name = '' THEN 'Услуга' ELSE name END,
                 CASE WHEN duration_min <> 0 THEN duration_min::VARCHAR || ' мин' END,
                 CASE WHEN base_price IS NOT NULL THEN printf('%.2f', base_price) || ' ₽' END) AS line
FROM services
"""


def render_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog as export text, in catalog order."""
    return catalog.orderBy(*CATALOG_ORDER).select(
        text_or_empty(F.col("service_name")).alias("service_name"),
        text_or_empty(F.col("salon_name")).alias("salon_name"),
        text_or_empty(F.col("city")).alias("city"),
        rouble_text(F.col("price")).alias("price"),
        F.col("salon_id").cast("string").alias("salon_id"),
        F.col("service_id").cast("string").alias("service_id"),
    )


def write_text_report(report: DataFrame, out: str) -> DataFrame:
    """Write a rendered report as CSV text with a header row and return it, computed once and in its order."""
    ensure_checkpoint_dir(report.sparkSession)
    report = report.checkpoint()
    report.write.mode("errorifexists").option("header", True).csv(out)
    return report


def catalog_export_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Render the catalog as export text and write it as a CSV table."""
    use_utc(spark)
    report = render_catalog(_catalog_columns(priced_offerings(load_tables(spark, path))))
    return write_text_report(report, out or work_dir(spark, "catalog_export_report"))


CATALOG_EXPORT_REPORT_SQL = """
SELECT COALESCE(v.name, '') AS service_name, COALESCE(s.name, '') AS salon_name, COALESCE(s.city, '') AS city,
       COALESCE(printf('%.2f', COALESCE(o.price, v.base_price)), '0.00') || ' ₽' AS price,
       o.salon_id::VARCHAR AS salon_id, o.service_id::VARCHAR AS service_id
FROM salon_services o JOIN salons s ON s.id = o.salon_id JOIN services v ON v.id = o.service_id
ORDER BY s.city, s.name, v.name, o.salon_id, o.service_id
"""


def service_price_spread(spark: SparkSession, path: str) -> DataFrame:
    """Per service, count, minimum, maximum and lower median of effective prices.

    The lower median is ``percentile_disc(0.5)``, an exact aggregate that keeps a
    count per distinct price, so it combines map-side before the shuffle.
    """
    use_utc(spark)
    p = priced_offerings(load_tables(spark, path))
    return p.groupBy("service_id").agg(
        F.first("service_name").alias("service_name"),
        F.count("*").alias("offerings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").cast(MONEY).alias("median_price"),
    )


SERVICE_PRICE_SPREAD_SQL = """
SELECT o.service_id, any_value(v.name) AS service_name, count(*) AS offerings,
       min(COALESCE(o.price, v.base_price)) AS min_price, max(COALESCE(o.price, v.base_price)) AS max_price,
       quantile_disc(COALESCE(o.price, v.base_price), 0.5) AS median_price
FROM salon_services o JOIN salons s ON s.id = o.salon_id JOIN services v ON v.id = o.service_id
GROUP BY o.service_id
"""


def approx_price_quantiles_by_city(spark: SparkSession, path: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per city in one pass (rank error about 1/accuracy of the count)."""
    use_utc(spark)
    p = priced_offerings(load_tables(spark, path))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        p.groupBy("city")
        .agg(F.count("*").alias("offerings"), q.alias("q"))
        .select(
            "city",
            "offerings",
            F.col("q")[0].cast(MONEY).alias("p25"),
            F.col("q")[1].cast(MONEY).alias("p50"),
            F.col("q")[2].cast(MONEY).alias("p75"),
        )
    )

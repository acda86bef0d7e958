import re
import uuid
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from slotwise.operators import offerings as o
from tests.oracle import assert_same, duck


def parse(text):
    if text is None:
        return None
    t = text.strip().replace("₽", "").replace(" ", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("100000000") else None


def in_range(v):
    return v is not None and Decimal(0) <= v <= Decimal(1000000)


def load(path):
    con = duck(path)
    feed = con.sql(
        "SELECT DISTINCT seq, action, salon_id, service_id, price_text FROM offering_changes ORDER BY seq"
    ).fetchall()
    salons = {r[0] for r in con.sql("SELECT id FROM salons").fetchall()}
    base = dict(con.sql("SELECT id, base_price FROM services").fetchall())
    rows = con.sql("SELECT salon_id, service_id, price FROM salon_services").fetchall()
    return feed, salons, base, rows


def norm_act(a):
    return a.strip().lower() if a is not None else None


def test_clean_price_feed_matches_sql(spark, sf01):
    assert_same(o.clean_price_feed(spark, sf01), sf01, o.CLEAN_PRICE_FEED_SQL)


def test_clean_price_feed_matches_python(spark, sf01):
    feed, *_ = load(sf01)
    want = {(s, t, parse(t) if parse(t) is not None else Decimal("0.00"), parse(t) is not None) for s, _, _, _, t in feed}
    got = {tuple(r) for r in o.clean_price_feed(spark, sf01).collect()}
    assert got == want


def test_apply_changes_matches_sequential_model(spark, sf01):
    feed, salons, base, rows = load(sf01)
    current = {}
    for s, v, p in rows:
        current.setdefault((s, v), []).append(p)
    want = set()
    for seq, action, s, v, text in feed:
        act = norm_act(action)
        price = parse(text)
        bad = text is not None and not in_range(price)
        pair = (s, v)
        if act not in ("add", "reprice", "remove"):
            want.add((seq, None, "invalid_action"))
        elif act == "add":
            if s not in salons:
                out = "unknown_salon"
            elif v not in base:
                out = "unknown_service"
            elif bad:
                out = "invalid_price"
            elif pair in current:
                out = "already_offered"
            else:
                out = "added"
                current[pair] = [price if text is not None else base[v]]
            want.add((seq, act, out))
        elif act == "reprice":
            if text is None or bad:
                out = "invalid_price"
            elif pair not in current:
                out = "not_offered"
            else:
                out = "repriced"
                current[pair] = [price] * len(current[pair])
            want.add((seq, act, out))
        else:
            out = "removed" if current.pop(pair, None) is not None else "not_offered"
            want.add((seq, act, out))
    out_dir = spark.conf.get("spark.checkpoint.dir") + f"/offerings-model-check-{uuid.uuid4().hex}"
    got = {tuple(r) for r in o.apply_offering_changes(spark, sf01, out=out_dir).collect()}
    assert got == want
    table = spark.read.parquet(out_dir + "/tables/salon_services.parquet").collect()
    final = sorted((r.salon_id, r.service_id, r.price) for r in table)
    model = sorted((s, v, p) for (s, v), ps in current.items() for p in ps)
    assert final == model


def test_single_verb_jobs_match_models(spark, sf01):
    feed, salons, base, rows = load(sf01)
    stored = {(s, v) for s, v, _ in rows}
    adds, added = set(), set()
    reprices, winners = {}, {}
    removes, removed = set(), set()
    for seq, action, s, v, text in feed:
        act, price, pair = norm_act(action), parse(text), (s, v)
        if act == "add":
            p = base.get(v) if text is None else price
            if s not in salons:
                adds.add((seq, "unknown_salon", None))
            elif v not in base:
                adds.add((seq, "unknown_service", None))
            elif not in_range(p):
                adds.add((seq, "invalid_price", None))
            elif pair in stored or pair in added:
                adds.add((seq, "already_offered", None))
            else:
                added.add(pair)
                adds.add((seq, "added", p))
        elif act == "reprice":
            if not in_range(price):
                reprices[seq] = ("invalid_price", None, pair)
            elif pair not in stored:
                reprices[seq] = ("not_offered", price, pair)
            else:
                reprices[seq] = ("repriced", price, pair)
                winners[pair] = seq
        elif act == "remove":
            if pair in stored and pair not in removed:
                removed.add(pair)
                removes.add((seq, "removed"))
            else:
                removes.add((seq, "not_offered"))
    want_reprice = set()
    for seq, (out, price, pair) in reprices.items():
        if out == "repriced" and winners[pair] != seq:
            out = "superseded"
        want_reprice.add((seq, out, price))
    assert {tuple(r) for r in o.add_offerings(spark, sf01).collect()} == adds
    assert {tuple(r) for r in o.reprice_offerings(spark, sf01).collect()} == want_reprice
    assert {tuple(r) for r in o.remove_offerings(spark, sf01).collect()} == removes


def test_price_text_forms(spark):
    # made-up staff inputs covering the accepted and rejected forms
    texts = ["2 500,50 ₽", "1,234.50", "", "-5", "12.345", "NaN", "Infinity", "1_000", "2 500", " 3000 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "price_text string")
    from pyspark.sql import functions as F

    from slotwise.functions.prices import parse_price

    got = [r[0] for r in df.select(parse_price(F.col("price_text"))).collect()]
    assert got == [parse(t) for t in texts]
    assert got[0] == Decimal("2500.50") and got[4] == Decimal("12.35") and got[3] == Decimal("-5.00")


def test_quoted_prices_equal_a_sequential_run(spark, sf01):
    out = spark.conf.get("spark.checkpoint.dir") + f"/quotes-{uuid.uuid4().hex}"
    got = {r.seq: r.price for r in o.quoted_booking_prices(spark, sf01, out=out).collect()}
    _, salons, base, rows = load(sf01)
    con = duck(sf01)
    current = {}
    for s, v, price in rows:
        if v in base:
            price = base[v] if price is None else price
            current[s, v] = min(price, current.get((s, v), price))
    changes = con.sql("SELECT DISTINCT requested_at, 0, seq, action, salon_id, service_id, price_text FROM offering_changes").fetchall()
    asked = con.sql(
        "SELECT DISTINCT event_ts, 1, seq, action, salon_id, service_id, NULL FROM booking_commands WHERE lower(trim(action)) = 'book'"
    ).fetchall()
    want = {}
    for _, is_request, seq, action, s, v, text in sorted(changes + asked, key=lambda r: r[:3]):
        act, pair = norm_act(action), (s, v)
        if is_request:
            want[seq] = current.get(pair) if s in salons and v in base else None
            continue
        price = base.get(v) if act == "add" and text is None else parse(text)
        if act == "remove":
            current.pop(pair, None)
        elif in_range(price) and v in base and ((act == "add" and pair not in current) or (act == "reprice" and pair in current)):
            current[pair] = price
    assert got == want and len(set(want.values())) > 10
    history = spark.read.parquet(f"{out}/tables/price_history.parquet")
    now = history.where("valid_to is null").collect()
    assert {(r.salon_id, r.service_id): r.price for r in now} == current and len(now) == len(current)
    assert history.where("valid_to <= valid_from").count() == 0

"""Column functions checked against plain Python on hand-made and random values."""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from almanac.functions import ids, keys, values


def _col(spark, vals, typ):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vals)], f"i int, v {typ}")


def test_validation_cases(spark):
    cases = {
        None: ("missing", None), "": ("length", None), "GDP@123": ("characters", None),
        "   ": ("blank", None), "gdp": (None, "GDP"), " GDP ": ("characters", None),
        "___": ("characters", None), "GDP\n": ("characters", None), "A" * 101: ("length", None),
        "a-b_1": (None, "A-B_1"), "é1": (None, "É1"), "ÅRSLØN-2": (None, "ÅRSLØN-2"),
        "\t": ("blank", None), "DDE X0": ("characters", None), "A" * 100: (None, "A" * 100),
        "x%20y": ("characters", None), "٣4": (None, "٣4"),
    }
    df = _col(spark, list(cases), "string")
    rows = df.select("v", ids.reject_reason(F.col("v")).alias("r"),
                     ids.normalized_id(F.col("v")).alias("s")).collect()
    for r in rows:
        assert (r.r, r.s) == cases[r.v], r.v


def test_validation_with_trim(spark):
    cases = {" GDP ": (None, "GDP"), "\tgdp\n": (None, "GDP"), "   ": ("blank", None),
             "": ("blank", None), "　x ": (None, "X"), None: ("missing", None),
             " a b ": ("characters", None)}
    df = _col(spark, list(cases), "string")
    rows = df.select("v", ids.reject_reason(F.col("v"), True).alias("r"),
                     ids.normalized_id(F.col("v"), True).alias("s")).collect()
    for r in rows:
        assert (r.r, r.s) == cases[r.v], repr(r.v)


def test_clean_value_cases(spark):
    cases = {"25000.0": 25000.0, ".": None, "not_a_number": None, " 1.5 ": 1.5, "1e3": 1000.0,
             "0": 0.0, "": None, "1,000": None, "1_000": None, "1d": None, "0x1p3": None,
             "nan": None, "NaN": None, "inf": None, "-2.5E-1": -0.25, "+.5": 0.5, "5.": 5.0,
             "—": None, "١٢": None, "n/a": None, None: None,
             "\x011": None, "1\x01": None, "\xa01.5\u2003": 1.5, "0X1P3": None, "+Infinity": None, "1e": None, "-": None}
    df = _col(spark, list(cases), "string")
    for r in df.select("v", values.clean_value(F.col("v")).alias("x")).collect():
        assert r.x == cases[r.v], repr(r.v)


def test_junk_flag(spark):
    df = _col(spark, [".", None, "1", "n/a", " 2 "], "string")
    got = {r.v: r.j for r in df.select("v", values.is_junk_value(F.col("v")).alias("j")).collect()}
    assert got == {".": False, None: False, "1": False, "n/a": True, " 2 ": False}


def test_clean_date_cases(spark):
    cases = {"2024-01-01": dt.date(2024, 1, 1), "2024-13-01": None, "2023-02-29": None,
             "2024-02-29": dt.date(2024, 2, 29), "2024-1-5": None, " 2024-01-01": None,
             "20240101": None, None: None, "2024-01-1 ": None, "2024-01-1T": None, "2024- 1-01": None, "+202-01-01": None}
    df = _col(spark, list(cases), "string")
    for r in df.select("v", values.clean_date(F.col("v")).alias("d")).collect():
        assert r.d == cases[r.v], repr(r.v)


def test_shortest_repr_matches_python(spark):
    rng = random.Random(7)
    vals = [0.0, -0.0, 25000.0, 3.7, 12345678.9, 0.1 + 0.2, 2.0 ** 60, 1 / 3, 1e-5, 1.5e16, 1e16, 9999999999999998.0, 0.0001,
            0.00012, 123456789012345.0, 1e22, 5e-324, 1.7976931348623157e308, -42.125, 100.0]
    # up to 15 significant digits: the values observations and documents carry
    for _ in range(600):
        digits = rng.randint(1, 15)
        mantissa = rng.randint(1, 10 ** digits - 1) * rng.choice((1, -1))
        vals.append(float(f"{mantissa}e{rng.randint(-20, 20)}"))
    df = _col(spark, vals, "double")
    for r in df.select("v", values.shortest_repr(F.col("v")).alias("s")).collect():
        assert r.s == repr(r.v), r.v


def _exact_display(x):
    if x is None:
        return "N/A"
    d = decimal.Decimal(x).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP)
    sign = "-" if x < 0 else ""
    whole, _, frac = f"{abs(d):f}".partition(".")
    frac = frac.rstrip("0")
    return sign + f"{int(whole):,}" + (f".{frac}" if frac else "")


def test_en_us_number_matches_exact_decimal(spark):
    rng = random.Random(11)
    vals = [25000.5, None, 24800.25, 25000.0, 0.0625, 1.0005, 2.675, -1234.5675, 1e9 + 0.0005,
            0.0, 999.9995, 1234567.891]
    vals += [round(rng.uniform(-1e7, 1e7), rng.randint(0, 5)) for _ in range(300)]
    vals += [rng.randint(0, 10**6) / 2000 for _ in range(200)]  # many exact halves
    df = _col(spark, vals, "double")
    got = df.select("v", values.en_us_number(F.col("v")).alias("s")).collect()
    for r in got:
        assert r.s == _exact_display(r.v), r.v
    assert {r.v: r.s for r in got if r.v in (25000.5, 24800.25, 25000.0, 0.0625)} == {
        25000.5: "25,000.5", 24800.25: "24,800.25", 25000.0: "25,000", 0.0625: "0.063"}


def test_packed_keys_order_and_round_trip(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    pairs = [(base + dt.timedelta(microseconds=rng.randint(-10**15, 10**15)),
              rng.randint(-2**63, 2**63 - 1)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "t timestamp_ntz, i bigint").withColumn(
        "k", keys.newest_key(F.col("t"), F.col("i")))
    rows = df.select("t", "i", "k", keys.key_timestamp(F.col("k")).alias("t2"),
                     keys.key_ident(F.col("k")).alias("i2")).collect()
    assert all(r.t == r.t2 and r.i == r.i2 for r in rows)
    assert [(r.t, r.i) for r in sorted(rows, key=lambda r: r.k)] == sorted(pairs)


def test_plain_decimal(spark):
    df = _col(spark, [400.0, -18.789000000000215, 0.1, 1e-9, 1e33, -0.0, None], "double")
    got = [r.s for r in df.orderBy("i").select(values.plain_decimal(F.col("v")).alias("s")).collect()]
    assert got == ["400", "-18.789000000000215", "0.1", "0.000000001", "1" + "0" * 33, "0", None]


def test_display_numbers_of_any_size(spark):
    df = _col(spark, [9000000000000.0625, -4500000000000.5, 2.0 ** 60, 1e33, 1e300, 0.0625, -1.9996], "double")
    got = [r.s for r in df.orderBy("i").select(values.en_us_number(F.col("v")).alias("s")).collect()]
    assert got == ["9,000,000,000,000.063", "-4,500,000,000,000.5", f"{2 ** 60:,}", f"{10 ** 33:,}",
                   f"{10 ** 300:,}", "0.063", "-2"]

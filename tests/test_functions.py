import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelcast.functions.dates import parse_collected_at, parse_effective_date
from fuelcast.functions.geohash import GEOHASH_ALPHABET, with_geohash
from fuelcast.functions.strings import normalize_city, normalize_code


def bisect_geohash(lat, lon, precision=5):
    """Plain bit-by-bit geohash: midpoints go to the lower half, outside values to the edge."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(5 * precision):
        if i % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            if lon > mid:
                bits.append(1)
                lon_lo = mid
            else:
                bits.append(0)
                lon_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat > mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
    out = ""
    for j in range(precision):
        v = 0
        for b in bits[5 * j:5 * j + 5]:
            v = v * 2 + b
        out += GEOHASH_ALPHABET[v]
    return out


def hashes(spark, pairs):
    df = spark.createDataFrame(pairs, "latitude double, longitude double")
    return [r.geohash for r in with_geohash(df).collect()]


def test_geohash_published_vectors(spark):
    assert hashes(spark, [(57.64911, 10.40744), (42.6, -5.6)]) == ["u4pru", "ezs42"]


def test_geohash_edges_and_nulls(spark):
    got = hashes(spark, [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (None, 1.0), (float("nan"), 1.0),
                         (100.0, 200.0), (-100.0, -200.0)])
    assert got == ["7zzzz", "zzzzz", "00000", None, None, "zzzzz", "00000"]


def test_geohash_demo_stations(spark):
    got = hashes(spark, [(-15.793889, -47.882778), (-23.550520, -46.633308), (40.391617, -111.850769),
                         (33.448376, -112.074036)])
    assert got == ["6vjyn", "6gyf4", "9x0my", "9tbq3"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.floats(-95, 95, allow_nan=False), st.floats(-185, 185, allow_nan=False)),
                min_size=1, max_size=20))
def test_geohash_equals_bisection(spark, pairs):
    got = hashes(spark, pairs)
    assert got == [bisect_geohash(la, lo) for la, lo in pairs]


def test_geohash_cell_boundaries_go_low(spark):
    # Exact grid lines of precision 5 (multiples of 360/8192 and 180/4096).
    step = 360.0 / 8192
    pairs = [(0.0, k * step - 180.0) for k in (1, 2, 4095, 4096, 8191)] + [(k * 180.0 / 4096 - 90.0, 0.0)
                                                                           for k in (1, 2048, 4095)]
    assert hashes(spark, pairs) == [bisect_geohash(a, b) for a, b in pairs]


def test_effective_date_parsing(spark):
    cases = [(" 2029-07-06 ", dt.date(2029, 7, 6)), ("2029-07-26T00:00:00", dt.date(2029, 7, 26)),
             ("2029-07-26 xx", dt.date(2029, 7, 26)), ("2026-02-30", None), ("2029-06-31", None),
             ("01/04/2026", None), ("2029/05/01", None), ("2026", None), ("", None), (None, None),
             ("not-a-date", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.d for r in df.select(parse_effective_date("s").alias("d")).collect()]
    assert got == [e for _, e in cases]


def test_effective_date_parsing_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("2026-02-30",), ("2026-04-01",)], "s string")
        assert [r.d for r in df.select(parse_effective_date("s").alias("d")).collect()] == [None, dt.date(2026, 4, 1)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_collected_at_parsing_is_utc(spark):
    cases = [("2029-04-10T17:16:18", dt.datetime(2029, 4, 10, 17, 16, 18)),
             ("2029-04-10 17:16:18", dt.datetime(2029, 4, 10, 17, 16, 18)),
             ("2029-04-10T17:16:18.000", dt.datetime(2029, 4, 10, 17, 16, 18)),
             ("2029-04-10T17:16:18Z", dt.datetime(2029, 4, 10, 17, 16, 18)),
             ("2029-04-09T00:19:38-05:00", dt.datetime(2029, 4, 9, 5, 19, 38)),
             ("2029-05-01T11:05:15-03:00", dt.datetime(2029, 5, 1, 14, 5, 15)),
             ("2029-02-30T11:05:15", None), ("n/a", None), (None, None), ("not-a-time", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = [r.t for r in df.select(F.date_format(parse_collected_at("s"), "yyyy-MM-dd HH:mm:ss")
                                      .alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Formatted in Sao Paulo time (UTC-3 in 2029): compare as UTC instants.
    expected = [None if e is None else (e - dt.timedelta(hours=3)).strftime("%Y-%m-%d %H:%M:%S") for _, e in cases]
    assert got == expected


def test_string_cleanup(spark):
    df = spark.createDataFrame([("  winston-salem ", " br ", "gasoline\t"), ("são  paulo", "Us", " diesel")],
                               "city string, country string, fuel string")
    rows = df.select(normalize_city("city").alias("c"), normalize_code("country").alias("k"),
                     normalize_code("fuel").alias("f")).collect()
    assert [tuple(r) for r in rows] == [("Winston-salem", "BR", "GASOLINE\t"), ("São  Paulo", "US", "DIESEL")]


def test_geohash_of_values_far_outside_the_range_is_the_edge_cell(spark):
    from fuelcast.functions.geohash import with_geohash
    rows = [(-1e18, 0.5), (-90.0, 0.5), (float("-inf"), 0.5), (float("inf"), 1e300), (90.0, 180.0)]
    cells = [r["geohash"] for r in with_geohash(spark.createDataFrame(rows, "latitude double, longitude double")).collect()]
    assert cells[0] == cells[1] == cells[2] and cells[3] == cells[4]

"""DuckDB statements that state what the reports compute, used as test oracles.

They run over the same tables registered as views under their own names
(``price_readings``, ``price_bands``, ``feed_lines``, ``forecasts``).  These
fragments define the shared intermediate tables; each report module builds
its full statement from them.
"""

from __future__ import annotations

# Geohash base-32 alphabet, in digit order.
_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _spread(col: str, bits: int, shift: int) -> str:
    terms = [f"(((({col}) >> {i}) & 1) << {2 * i + shift})" for i in range(bits)]
    return " | ".join(terms)


def _cell_sql(v: str, low: float, span: float, bits: int) -> str:
    cells = 1 << bits
    step = span / cells
    g = f"least(greatest(CAST(ceil(({v} - ({low})) * {float(cells)} / {span}) AS BIGINT) - 1, 0), {cells - 1})"
    return (f"(CASE WHEN {g} < {cells - 1} AND {v} > ({low}) + CAST({g} + 1 AS DOUBLE) * {step} THEN {g} + 1 "
            f"WHEN {g} > 0 AND {v} <= ({low}) + CAST({g} AS DOUBLE) * {step} THEN {g} - 1 ELSE {g} END)")


def geohash_sql(lat: str = "latitude", lon: str = "longitude") -> str:
    """A DuckDB expression for the precision-5 geohash of (lat, lon)."""
    lon_cell = _cell_sql(lon, -180.0, 360.0, 13)
    lat_cell = _cell_sql(lat, -90.0, 180.0, 12)
    code = f"(({_spread(lon_cell, 13, 0)}) | ({_spread(lat_cell, 12, 1)}))"
    chars = " || ".join(
        f"substr('{_ALPHABET}', CAST(((({code}) >> {5 * (4 - j)}) & 31) AS INTEGER) + 1, 1)" for j in range(5))
    return (f"CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) "
            f"AND NOT isnan({lon}) THEN {chars} END")


def initcap_sql(expr: str) -> str:
    """Capitalise each space-separated word (first letter upper, rest lower)."""
    return (f"array_to_string(list_transform(string_split({expr}, ' '), "
            f"lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ')")


_TS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_DAY = r"^(\d{4}-\d{2}-\d{2})([T ].*)?$"


def effective_date_sql(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({trimmed}, '{_DAY}') "
            f"THEN try_cast(substr({trimmed}, 1, 10) AS DATE) END")


def collected_at_sql(expr: str) -> str:
    zone = f"regexp_extract({expr}, '{_TS}', 4)"
    local = (f"try_cast(regexp_extract({expr}, '{_TS}', 1) || ' ' || regexp_extract({expr}, '{_TS}', 2) "
             f"|| regexp_extract({expr}, '{_TS}', 3) AS TIMESTAMP)")
    minutes = (f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
               f"(CASE WHEN substr({zone}, 1, 1) = '+' THEN 1 ELSE -1 END) * "
               f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)")
    return (f"CASE WHEN regexp_matches({expr}, '{_TS}') "
            f"THEN {local} - to_minutes(CAST({minutes} AS BIGINT)) END")


def normalized_select(source: str = "price_readings", date_is_text: bool = True, extra: str = "") -> str:
    """Normalised, typed rows of a raw table, in curated column order (no row removed)."""
    day = effective_date_sql("effective_date") if date_is_text else "effective_date"
    return f"""SELECT {extra}trim(event_id, ' ') AS event_id,
  trim(upper(country_code), ' ') AS country_code,
  trim(upper(region_code), ' ') AS region_code,
  {initcap_sql("lower(trim(city, ' '))")} AS city,
  trim(upper(station_id), ' ') AS station_id,
  trim(upper(brand), ' ') AS brand,
  trim(upper(fuel_type), ' ') AS fuel_type,
  trim(upper(currency), ' ') AS currency,
  price, tax_percent, latitude, longitude,
  {day} AS effective_date,
  {collected_at_sql("collected_at")} AS collected_at_ts,
  trim(upper(source_api), ' ') AS source_api
FROM {source}"""


COMPLETE_CONDITION = """event_id IS NOT NULL AND effective_date IS NOT NULL AND collected_at_ts IS NOT NULL
  AND price IS NOT NULL AND NOT isnan(price) AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)"""

VERSION_ORDER = """collected_at_ts DESC, country_code ASC NULLS LAST, region_code ASC NULLS LAST,
  city ASC NULLS LAST, station_id ASC NULLS LAST, brand ASC NULLS LAST, fuel_type ASC NULLS LAST,
  currency ASC NULLS LAST, price ASC NULLS LAST, tax_percent ASC NULLS LAST, latitude ASC NULLS LAST,
  longitude ASC NULLS LAST, effective_date ASC NULLS LAST, source_api ASC NULLS LAST"""

REPORT_LOAD_TIME_SQL = "TIMESTAMP '2029-08-01 00:00:00'"


def curated_ctes(source_select: str | None = None) -> str:
    """CTEs ``bands``, ``normalized``, ``latest`` and ``curated``."""
    source_select = source_select or normalized_select()
    return f"""bands AS (SELECT DISTINCT country_code, fuel_type, min_price, max_price FROM price_bands),
normalized AS ({source_select}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {VERSION_ORDER}) AS rn
  FROM normalized WHERE {COMPLETE_CONDITION}),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
curated AS (SELECT l.*, {REPORT_LOAD_TIME_SQL} AS ingested_at FROM latest l
  JOIN bands b ON l.country_code = b.country_code AND l.fuel_type = b.fuel_type
  WHERE l.price BETWEEN b.min_price AND b.max_price)"""


CURATED_COLUMNS_SQL = """event_id, country_code, region_code, city, station_id, brand, fuel_type, currency,
  price, tax_percent, latitude, longitude, effective_date, collected_at_ts, source_api, ingested_at"""


def feature_ctes(source_select: str | None = None) -> str:
    """CTEs up to ``features`` (the daily feature table)."""
    return f"""{curated_ctes(source_select)},
cells AS (SELECT *, {geohash_sql()} AS geohash FROM curated),
daily AS (SELECT effective_date, country_code, fuel_type, brand, geohash, avg(price) AS avg_price,
  stddev_pop(price) AS station_price_stddev, count(DISTINCT station_id) AS stations_count
  FROM cells GROUP BY effective_date, country_code, fuel_type, brand, geohash),
features AS (SELECT effective_date, country_code, fuel_type, brand, geohash, avg_price,
  coalesce(station_price_stddev, 0.0) AS station_price_stddev, stations_count,
  avg(avg_price) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
  avg(avg_price) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg_30d,
  coalesce(stddev_pop(avg_price) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0.0) AS volatility_7d,
  lag(avg_price, 1) OVER s AS lag_1d_price,
  lead(avg_price, 1) OVER s AS target_next_day_price,
  CAST(dayofweek(effective_date) + 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN dayofweek(effective_date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM daily
  WINDOW s AS (PARTITION BY country_code, fuel_type, brand, geohash ORDER BY effective_date))"""


RAW_COLUMN_NAMES = ["event_id", "country_code", "region_code", "city", "station_id", "brand", "fuel_type",
                    "currency", "price", "tax_percent", "latitude", "longitude", "effective_date", "collected_at",
                    "source_api"]
RAW_AS_PREFIXED = ", ".join(f"{c} AS raw_{c}" for c in RAW_COLUMN_NAMES) + ", "
RAW_FROM_PREFIXED = ", ".join(f"raw_{c} AS {c}" for c in RAW_COLUMN_NAMES)
RAW_ORDER = ", ".join(f"raw_{c} ASC NULLS LAST" for c in RAW_COLUMN_NAMES)


def parsed_lines_select(source: str = "feed_lines", folder_day: bool = False) -> str:
    """Raw fields of every non-empty JSON line (DuckDB), as the permissive reader yields them.

    The literal NaN, which DuckDB's JSON reader rejects, is swapped for a
    marker string before parsing and turned back into NaN afterwards.
    """
    text = "regexp_replace(line, ':\\s*NaN(\\s*[,}])', ': \"__nan__\"\\1', 'g')"
    valid = "(o IS NOT NULL)"

    def string_field(c):
        v = f"json_extract(o, '$.{c}')"
        return (f"CASE WHEN {valid} THEN (CASE WHEN json_type({v}) = 'VARCHAR' THEN json_extract_string(o, '$.{c}') "
                f"WHEN json_type({v}) IN ('NULL') OR {v} IS NULL THEN NULL ELSE CAST({v} AS VARCHAR) END) END AS {c}")

    def double_field(c):
        v = f"json_extract(o, '$.{c}')"
        return (f"CASE WHEN {valid} THEN (CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract_string(o, '$.{c}') AS DOUBLE) "
                f"WHEN json_extract_string(o, '$.{c}') = '__nan__' THEN CAST('NaN' AS DOUBLE) END) END AS {c}")

    doubles = {"price", "tax_percent", "latitude", "longitude"}
    fields = []
    for c in RAW_COLUMN_NAMES:
        if c == "effective_date" and folder_day:
            continue
        fields.append(double_field(c) if c in doubles else string_field(c))
    if folder_day:
        fields.append("CAST(regexp_extract(file_path, '(^|/)effective_date=(\\d{4}-\\d{2}-\\d{2})(/|$)', 2) "
                      "AS DATE) AS effective_date")
    obj = "CASE WHEN json_valid(t) THEN (CASE WHEN json_type(t) = 'OBJECT' THEN t END) END"
    return (f"SELECT {', '.join(fields)} FROM (SELECT *, {obj} AS o FROM "
            f"(SELECT *, {text} AS t FROM {source} WHERE line <> ''))")

"""The listing jobs restated as plain SQL (DuckDB dialect), used to test them.

Each statement reads the input tables by their names (`car_listings`,
`price_events`, `dealers`, `dealer_changes`, `export_lines`, `make_catalog`) and returns the
same rows as the Spark job of the same name. They are written independently
of the Spark code: exact means use integer arithmetic on scaled decimals, and
the half-to-even rounding of mean days works on the exact binary value.
Queries whose results are random, approximate or written to files elsewhere
have no statement here.
"""

from __future__ import annotations

# Placeholder texts, price and year validation, and the finite-number rule.
_DAYS = (
    r"CASE WHEN regexp_full_match(daysonmarket, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') "
    r"AND isfinite(TRY_CAST(trim(daysonmarket, E' \t\n\r\f\x0b') AS DOUBLE)) "
    r"THEN TRY_CAST(trim(daysonmarket, E' \t\n\r\f\x0b') AS DOUBLE) END"
)

TYPED_LISTINGS_SQL = rf"""
SELECT listing_id,
  CASE WHEN make_name IN ('None', 'NULL', '') THEN NULL ELSE make_name END AS make_name,
  CASE WHEN model_name IN ('None', 'NULL', '') THEN NULL ELSE model_name END AS model_name,
  CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?') THEN CAST(price AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) END AS year,
  CASE WHEN city IN ('None', 'NULL', '') THEN NULL ELSE city END AS city,
  {_DAYS} AS daysonmarket,
  CASE WHEN description IN ('None', 'NULL', '') THEN NULL ELSE description END AS description,
  dealer_id, scraped_at, ingested_at
FROM car_listings
"""

_NOISE = "(?i)(am/fm|sirius|volume control|equipment|console|rear window|wiper|preferred group|--|in)"

CLEAN_WITH_EXTRAS_SQL = rf"""
SELECT * FROM ({TYPED_LISTINGS_SQL}) t
WHERE make_name IS NOT NULL AND model_name IS NOT NULL
  AND NOT regexp_full_match(model_name, '[0-9.\-]+')
  AND NOT regexp_matches(model_name, '{_NOISE}')
"""

CLEAN_LISTINGS_SQL = f"""
SELECT listing_id, make_name, model_name, price, year, city, daysonmarket, description
FROM ({CLEAN_WITH_EXTRAS_SQL}) c
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_WITH_EXTRAS_SQL})\n{body}"


def _mean_cents(total: str, n: str) -> str:
    """Half-up cents of total/n where total is DECIMAL(38,6); as DOUBLE."""
    scaled = f"CAST({total} * 1000000 AS HUGEINT)"
    return (
        f"CASE WHEN {n} > 0 THEN CAST((2 * {scaled} + 10000 * CAST({n} AS HUGEINT)) "
        f"// (20000 * CAST({n} AS HUGEINT)) AS DOUBLE) / 100.0 END"
    )


def _summary_from(source: str, keys: str = "make_name, model_name") -> str:
    return f"""
SELECT {keys}, total_cars, min_price, max_price,
       {_mean_cents('price_sum', 'price_n')} AS avg_price, years
FROM (
  SELECT {keys}, COUNT(*) AS total_cars, MIN(price) AS min_price, MAX(price) AS max_price,
         SUM(CAST(price AS DECIMAL(26,6))) AS price_sum, COUNT(price) AS price_n,
         coalesce(list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))), []::INTEGER[]) AS years
  FROM {source} GROUP BY {keys}
) g
"""


MAKE_MODEL_SUMMARY_SQL = _with_clean(_summary_from("clean"))

MODEL_COUNTS_SQL = _with_clean("SELECT make_name, model_name, COUNT(*) AS total_cars FROM clean GROUP BY 1, 2")

MODEL_PRICE_RANGE_SQL = _with_clean(
    "SELECT make_name, model_name, MIN(price) AS min_price, MAX(price) AS max_price FROM clean GROUP BY 1, 2"
)

MODEL_AVG_PRICE_SQL = _with_clean(
    f"""SELECT make_name, model_name, {_mean_cents('s', 'n')} AS avg_price FROM (
  SELECT make_name, model_name, SUM(CAST(price AS DECIMAL(26,6))) AS s, COUNT(price) AS n
  FROM clean GROUP BY 1, 2) g"""
)

MODEL_YEARS_SQL = _with_clean(
    """SELECT make_name, model_name,
  coalesce(list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))), []::INTEGER[]) AS years
FROM clean GROUP BY 1, 2"""
)

SUMMARY_HEAD_SQL = _with_clean(
    f"SELECT * FROM ({_summary_from('clean')}) s ORDER BY make_name NULLS FIRST, model_name NULLS FIRST LIMIT 10"
)

# Mean days on market rounded to one decimal, half-to-even on the exact binary value.
_ROUND_TENTHS = """(CASE
  WHEN t - floor(t) = 0.5 AND e > 0 THEN ceil(t)
  WHEN t - floor(t) = 0.5 AND e < 0 THEN floor(t)
  WHEN t - floor(t) = 0.5 THEN 2 * round(t / 2)
  ELSE round(t) END) / 10.0"""

_MEASURABLE = """measurable AS (
  SELECT *, CASE WHEN price > 50000 THEN 'high' WHEN price >= 20000 THEN 'medium' ELSE 'low' END AS price_range
  FROM clean WHERE price IS NOT NULL AND daysonmarket IS NOT NULL
)"""

_WORDS = r"""list_filter(regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}_]+'),
                    lambda w: regexp_full_match(w, '[a-z]{3,}'))"""

SEGMENT_DAYS_SQL = _with_clean(
    f""", {_MEASURABLE},
g AS (SELECT city, year, price_range, COUNT(*) AS total_cars, SUM(daysonmarket) AS total_days
      FROM measurable GROUP BY 1, 2, 3),
r AS (SELECT *, (total_days / total_cars) * 8 + (total_days / total_cars) * 2 AS t FROM g),
r2 AS (SELECT *, (total_days / total_cars) * 2 - (t - (total_days / total_cars) * 8) AS e FROM r)
SELECT city, year, price_range, total_cars, total_days, {_ROUND_TENTHS} AS avg_days FROM r2"""
)

_TERM_COUNTS = f"""terms AS (
  SELECT city, year, price_range, word, COUNT(*) AS occurrences
  FROM (SELECT city, year, price_range, unnest({_WORDS}) AS word FROM measurable) u
  GROUP BY 1, 2, 3, 4
)"""

SEGMENT_TERM_COUNTS_SQL = _with_clean(f", {_MEASURABLE}, {_TERM_COUNTS} SELECT * FROM terms")

_TOP = """top AS (
  SELECT * FROM (
    SELECT city, year, price_range,
           CAST(row_number() OVER (PARTITION BY city, year, price_range
                                   ORDER BY occurrences DESC, word ASC) AS INTEGER) AS rank,
           word, occurrences
    FROM terms) x
  WHERE rank <= 3
)"""

SEGMENT_TOP_WORDS_SQL = _with_clean(f", {_MEASURABLE}, {_TERM_COUNTS}, {_TOP} SELECT * FROM top")

_REPORT_BODY = f""", {_MEASURABLE}, {_TERM_COUNTS}, {_TOP},
g AS (SELECT city, year, price_range, COUNT(*) AS total_cars, SUM(daysonmarket) AS total_days
      FROM measurable GROUP BY 1, 2, 3),
r AS (SELECT *, (total_days / total_cars) * 8 + (total_days / total_cars) * 2 AS t FROM g),
r2 AS (SELECT *, (total_days / total_cars) * 2 - (t - (total_days / total_cars) * 8) AS e FROM r),
w AS (SELECT city, year, price_range, list(word ORDER BY rank) AS top_words FROM top GROUP BY 1, 2, 3),
report AS (
  SELECT r2.city, r2.year, r2.price_range, r2.total_cars, {_ROUND_TENTHS} AS avg_days,
         coalesce(w.top_words, []::VARCHAR[]) AS top_words
  FROM r2 LEFT JOIN w ON r2.city IS NOT DISTINCT FROM w.city AND r2.year IS NOT DISTINCT FROM w.year
                     AND r2.price_range = w.price_range
)"""

CITY_YEAR_BAND_REPORT_SQL = _with_clean(f"{_REPORT_BODY} SELECT * FROM report")

REPORT_PREVIEW_SQL = _with_clean(
    f"{_REPORT_BODY} SELECT * FROM report ORDER BY city NULLS FIRST, year NULLS FIRST, price_range NULLS FIRST LIMIT 10"
)

ROW_COUNT_SQL = "SELECT COUNT(*) AS rows FROM car_listings"

_RAW_COLUMNS = (
    "listing_id", "vin", "make_name", "model_name", "trim_name", "body_type", "price", "year", "mileage",
    "city", "dealer_id", "daysonmarket", "listed_date", "description", "scraped_at", "ingested_at",
)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows "
    f"FROM car_listings"
    for i, c in enumerate(_RAW_COLUMNS)
)

_TEXT_COLUMNS = [c for c in _RAW_COLUMNS if c not in ("listing_id", "dealer_id", "scraped_at", "ingested_at")]

SENTINEL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"COUNT(*) FILTER (WHERE {c} = 'None') AS none_rows, "
    f"COUNT(*) FILTER (WHERE {c} = 'NULL') AS null_text_rows, "
    f"COUNT(*) FILTER (WHERE {c} = '') AS empty_rows, "
    rf"COUNT(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '\s+')) AS blank_rows "
    f"FROM car_listings"
    for c in _TEXT_COLUMNS
)

VALIDATE_PRICE_SQL = r"""SELECT listing_id, price AS price_text,
  CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?') THEN CAST(price AS DOUBLE) END AS price
FROM car_listings"""

VALIDATE_YEAR_SQL = """SELECT listing_id, year AS year_text,
  CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN CAST(year AS INTEGER) END AS year
FROM car_listings"""

CAST_COLUMNS_SQL = rf"""SELECT listing_id,
  CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?') THEN CAST(price AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) END AS year,
  {_DAYS} AS daysonmarket
FROM car_listings"""

PROJECT_LISTINGS_SQL = (
    "SELECT listing_id, make_name, model_name, price, year, city, daysonmarket, description FROM car_listings"
)


def _nullif_sentinel(c: str) -> str:
    return f"CASE WHEN {c} IN ('None', 'NULL', '') THEN NULL ELSE {c} END AS {c}"


NORMALIZE_NULLS_SQL = (
    "SELECT listing_id, "
    + ", ".join(
        _nullif_sentinel(c)
        for c in ("make_name", "model_name", "price", "year", "city", "daysonmarket", "description")
    )
    + " FROM car_listings"
)

REQUIRE_KEYS_SQL = f"SELECT * FROM ({NORMALIZE_NULLS_SQL}) n WHERE make_name IS NOT NULL AND model_name IS NOT NULL"

REJECT_NUMERIC_MODELS_SQL = r"""SELECT listing_id, make_name, model_name FROM car_listings
WHERE model_name IS NOT NULL AND NOT regexp_full_match(model_name, '[0-9.\-]+')"""

REJECT_NOISE_MODELS_SQL = f"""SELECT listing_id, make_name, model_name FROM car_listings
WHERE model_name IS NOT NULL AND NOT regexp_matches(model_name, '{_NOISE}')"""

PRICE_BANDS_SQL = _with_clean(
    """SELECT listing_id, price,
  CASE WHEN price > 50000 THEN 'high' WHEN price >= 20000 THEN 'medium' WHEN price < 20000 THEN 'low' END AS price_range
FROM clean"""
)

TOKENIZE_SQL = _with_clean(f"SELECT listing_id, {_WORDS} AS words FROM clean")

_KEYED = "CAST(('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS UBIGINT)"

KEYED_SAMPLE_ROWS_SQL = (
    f"SELECT * FROM ({CLEAN_LISTINGS_SQL}) c WHERE {_KEYED} < 0.1 * 4294967296"
)

KEYED_SAMPLED_SUMMARIES_SQL = _with_clean(
    f""", tagged AS (
  SELECT f.fraction, clean.* FROM clean
  JOIN (VALUES (0.1), (0.3), (0.5)) f(fraction) ON {_KEYED} < f.fraction * 4294967296
)
{_summary_from('tagged', 'CAST(fraction AS DOUBLE) AS fraction, make_name, model_name').replace('GROUP BY CAST(fraction AS DOUBLE) AS fraction, make_name, model_name', 'GROUP BY 1, 2, 3')}"""
)

CLEAN_QUARANTINE_SQL = rf"""SELECT listing_id, make_name, model_name, reason FROM (
  SELECT listing_id, make_name, model_name,
    CASE WHEN make_name IS NULL OR make_name IN ('None', 'NULL', '') OR model_name IS NULL
              OR model_name IN ('None', 'NULL', '') THEN 'missing_make_or_model'
         WHEN regexp_full_match(model_name, '[0-9.\-]+') THEN 'numeric_model'
         WHEN regexp_matches(model_name, '{_NOISE}') THEN 'noise_model' END AS reason
  FROM car_listings) q
WHERE reason IS NOT NULL"""

CLEANING_AUDIT_SQL = rf"""WITH r AS (
  SELECT *,
    CASE WHEN make_name IS NULL OR make_name IN ('None', 'NULL', '') OR model_name IS NULL
              OR model_name IN ('None', 'NULL', '') THEN 'missing_make_or_model'
         WHEN regexp_full_match(model_name, '[0-9.\-]+') THEN 'numeric_model'
         WHEN regexp_matches(model_name, '{_NOISE}') THEN 'noise_model' END AS reason,
    {_DAYS} AS days_value
  FROM car_listings)
SELECT 'input' AS step, COUNT(*) AS rows FROM r
UNION ALL SELECT 'price_invalid', COUNT(*) FROM r
  WHERE price IS NOT NULL AND NOT regexp_full_match(price, '[0-9]+(\.[0-9]+)?')
UNION ALL SELECT 'year_invalid', COUNT(*) FROM r WHERE year IS NOT NULL AND NOT regexp_full_match(year, '[0-9]{{4}}')
UNION ALL SELECT 'days_invalid', COUNT(*) FROM r WHERE daysonmarket IS NOT NULL AND days_value IS NULL
UNION ALL SELECT 'missing_make_or_model', COUNT(*) FROM r WHERE reason = 'missing_make_or_model'
UNION ALL SELECT 'numeric_model', COUNT(*) FROM r WHERE reason = 'numeric_model'
UNION ALL SELECT 'noise_model', COUNT(*) FROM r WHERE reason = 'noise_model'
UNION ALL SELECT 'kept', COUNT(*) FROM r WHERE reason IS NULL"""

LATE_ARRIVAL_PROFILE_SQL = """SELECT CAST(scraped_at AS DATE) AS day, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE ingested_at > scraped_at + INTERVAL 24 HOUR) AS late_rows,
  COUNT(*) FILTER (WHERE ingested_at < scraped_at) AS early_rows,
  CAST(trunc(MAX(epoch_us(ingested_at) - epoch_us(scraped_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM car_listings GROUP BY 1"""

_LATEST_ORDER = (
    "ORDER BY scraped_at DESC, ingested_at DESC, price ASC NULLS FIRST, "
    "daysonmarket ASC NULLS FIRST, description ASC NULLS FIRST"
)


def _then_least_row(columns) -> str:
    """Remaining ties go to the least whole row, columns in table order, NULLs first."""
    return ", " + ", ".join(f"{c} ASC NULLS FIRST" for c in columns)


_RAW_REST = (
    "vin", "make_name", "model_name", "trim_name", "body_type", "price", "year", "mileage", "city",
    "dealer_id", "daysonmarket", "listed_date", "description", "scraped_at", "ingested_at",
)
_CLEAN_REST = ("make_name", "model_name", "year", "city")

LISTING_DEDUP_LATEST_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id {_LATEST_ORDER}{_then_least_row(_RAW_REST)}) AS rn
  FROM car_listings) x
WHERE rn = 1"""

CURRENT_LISTINGS_SQL = _with_clean(
    f"""SELECT listing_id, make_name, model_name, price, year, city, daysonmarket, description,
  scraped_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id {_LATEST_ORDER}{_then_least_row(_CLEAN_REST)}) AS rn
  FROM clean) x
WHERE rn = 1"""
)

MAKE_MODEL_SUMMARY_CURRENT_SQL = f"WITH cur AS ({CURRENT_LISTINGS_SQL})\n{_summary_from('cur')}"

VIN_RELISTING_GROUPS_SQL = """SELECT vin, COUNT(DISTINCT listing_id) AS listings,
  list_sort(list_distinct(list(listing_id))) AS listing_ids,
  MIN(scraped_at) AS first_scraped, MAX(scraped_at) AS last_scraped
FROM car_listings WHERE vin IS NOT NULL GROUP BY vin HAVING COUNT(DISTINCT listing_id) >= 2"""

ORPHAN_DEALER_REFS_SQL = """SELECT dealer_id, COUNT(*) AS rows, COUNT(DISTINCT listing_id) AS listings
FROM car_listings WHERE dealer_id IS NOT NULL AND dealer_id NOT IN (SELECT dealer_id FROM dealers)
GROUP BY dealer_id"""

DEALER_INVENTORY_SUMMARY_SQL = _with_clean(
    f"""SELECT d.dealer_id, d.dealer_name, d.city, d.state, g.total_cars, g.min_price, g.max_price,
  {_mean_cents('g.s', 'g.n')} AS avg_price
FROM (SELECT dealer_id, COUNT(*) AS total_cars, MIN(price) AS min_price, MAX(price) AS max_price,
             SUM(CAST(price AS DECIMAL(26,6))) AS s, COUNT(price) AS n
      FROM clean WHERE dealer_id IS NOT NULL GROUP BY dealer_id) g
JOIN dealers d ON d.dealer_id = g.dealer_id"""
)

DROP_HEADER_LINES_SQL = """SELECT * FROM export_lines
WHERE value <> 'make_name,model_name,price,year,city,daysonmarket,description'"""

INSPECT_TABLE_SQL = f"""SELECT CAST(position AS INTEGER) AS position, column_name, data_type, n AS rows
FROM (VALUES (1, 'listing_id', 'bigint'), (2, 'make_name', 'string'), (3, 'model_name', 'string'),
             (4, 'price', 'double'), (5, 'year', 'int'), (6, 'city', 'string'),
             (7, 'daysonmarket', 'double'), (8, 'description', 'string')) t(position, column_name, data_type)
JOIN (SELECT COUNT(*) AS n FROM ({CLEAN_LISTINGS_SQL}) c) k ON TRUE"""

_DEDUP_EVENTS = """events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type NULLS FIRST,
                                 new_price NULLS FIRST, source NULLS FIRST) AS rn
    FROM price_events) x WHERE rn = 1
)"""

PRICE_EVENT_STREAM_DEDUP_SQL = f"WITH {_DEDUP_EVENTS} SELECT * FROM events"

_TYPED_EVENTS = r"""typed AS (
  SELECT *, lower(trim(event_type, E' \t\n\r\f\x0b')) AS kind,
         CASE WHEN regexp_full_match(new_price, '[0-9]+(\.[0-9]+)?') THEN CAST(new_price AS DOUBLE) END AS price
  FROM events
  WHERE lower(trim(event_type, E' \t\n\r\f\x0b')) IN ('price_change', 'relisted', 'sold', 'delisted')
)"""

LISTING_CURRENT_STATE_SQL = f"""WITH {_DEDUP_EVENTS}, {_TYPED_EVENTS},
last AS (SELECT listing_id, arg_max(kind, (event_time, event_id)) AS kind, MAX(event_time) AS last_event_time,
                COUNT(*) AS events FROM typed GROUP BY 1),
offer AS (SELECT listing_id, arg_max(price, (event_time, event_id)) AS current_price FROM typed
          WHERE kind IN ('price_change', 'relisted') AND price IS NOT NULL GROUP BY 1)
SELECT last.listing_id,
  CASE WHEN kind IN ('price_change', 'relisted') THEN 'active' ELSE kind END AS status,
  offer.current_price, last.last_event_time, last.events
FROM last LEFT JOIN offer USING (listing_id)"""

LISTING_PRICE_HISTORY_SQL = f"""WITH {_DEDUP_EVENTS}, {_TYPED_EVENTS},
o AS (SELECT listing_id, event_time, event_id, price,
             lag(price) OVER (PARTITION BY listing_id ORDER BY event_time, event_id) AS prev
      FROM typed WHERE kind IN ('price_change', 'relisted') AND price IS NOT NULL)
SELECT listing_id, list(price ORDER BY event_time, event_id) AS prices,
  COUNT(*) FILTER (WHERE price < prev) AS drops,
  MIN(event_time) AS first_event_time, MAX(event_time) AS last_event_time
FROM o GROUP BY listing_id"""

SOLD_TIME_TO_SALE_SQL = f"""WITH cur AS ({CURRENT_LISTINGS_SQL}), {_DEDUP_EVENTS}, {_TYPED_EVENTS},
first_seen AS (SELECT listing_id, MIN(scraped_at) AS first_seen FROM car_listings GROUP BY 1),
sold AS (SELECT listing_id, MIN(event_time) AS sold_at FROM typed WHERE kind = 'sold' GROUP BY 1)
SELECT make_name, model_name, COUNT(*) AS sold_listings,
  CAST(SUM(CAST(epoch_us(sold_at) - epoch_us(first_seen) AS HUGEINT)) AS DOUBLE)
    / (CAST(COUNT(*) AS DOUBLE) * 86400000000.0) AS avg_days_to_sale
FROM cur JOIN first_seen USING (listing_id) JOIN sold USING (listing_id)
GROUP BY make_name, model_name"""

DAILY_LISTING_COUNTS_SQL = _with_clean(
    """SELECT CAST(date_trunc('day', scraped_at) AS TIMESTAMP) AS window_start, make_name,
  COUNT(*) AS scrapes, COUNT(DISTINCT listing_id) AS listings
FROM clean GROUP BY 1, 2"""
)

CSV_MULTILINE_SCAN_SQL = """SELECT CAST(listing_id AS VARCHAR) AS listing_id, nullif(vin, '') AS vin,
  nullif(make_name, '') AS make_name, nullif(model_name, '') AS model_name, nullif(trim_name, '') AS trim_name,
  nullif(body_type, '') AS body_type, nullif(price, '') AS price, nullif(year, '') AS year,
  nullif(mileage, '') AS mileage, nullif(city, '') AS city, CAST(dealer_id AS VARCHAR) AS dealer_id,
  nullif(daysonmarket, '') AS daysonmarket, nullif(listed_date, '') AS listed_date,
  nullif(description, '') AS description
FROM car_listings"""

CSV_ROUNDTRIP_SQL = f"""SELECT listing_id, nullif(make_name, '') AS make_name, nullif(model_name, '') AS model_name,
  price, year, nullif(city, '') AS city, daysonmarket, nullif(description, '') AS description
FROM ({CLEAN_LISTINGS_SQL}) c"""

TEXT_GLOB_SCAN_SQL = "SELECT value FROM export_lines"

_VALIDATED_COLUMNS = {
    "price": r"CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?') THEN 1 END",
    "year": "CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN 1 END",
    "daysonmarket": _DAYS,
}

DROP_SPARSE_COLUMNS_SQL = "SELECT *, total_rows > 0 AND null_rows * 10 > total_rows * 7 AS dropped FROM (" + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE ({_VALIDATED_COLUMNS.get(c, c)}) IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(COUNT(*) AS BIGINT) AS total_rows FROM car_listings"
    for i, c in enumerate(_RAW_COLUMNS)
) + ") p"

_CATALOG_KEYS = r"""names AS (
  SELECT lower(spelling) AS match_key, arg_min(make_id, make_id) AS make_id, arg_min(make_name, make_id) AS catalog_make
  FROM (SELECT make_id, make_name, unnest(list_prepend(make_name, aliases)) AS spelling FROM make_catalog) e
  GROUP BY 1
)"""

_STRIP = r"regexp_replace(make_name, '^\s+|\s+$', '', 'g')"

MAKE_CATALOG_MATCH_SQL = f"""WITH {_CATALOG_KEYS}
SELECT s.raw_make, n.make_id, n.catalog_make, s.rows
FROM (SELECT make_name AS raw_make, COUNT(*) AS rows FROM car_listings GROUP BY 1) s
LEFT JOIN names n ON lower(regexp_replace(s.raw_make, '^\\s+|\\s+$', '', 'g')) = n.match_key"""

CATALOG_MAKE_SUMMARY_SQL = _with_clean(
    f""", {_CATALOG_KEYS},
m AS (SELECT c.*, n.make_id, n.catalog_make FROM clean c
      LEFT JOIN names n ON lower({_STRIP}) = n.match_key)
SELECT make_id, catalog_make, COUNT(*) AS total_cars, COUNT(DISTINCT model_name) AS models,
  MIN(price) AS min_price, MAX(price) AS max_price,
  {_mean_cents('SUM(CAST(price AS DECIMAL(26,6)))', 'COUNT(price)')} AS avg_price
FROM m GROUP BY make_id, catalog_make"""
)

DEALER_RATING_PRICE_SQL = _with_clean(
    f"""SELECT CAST(floor(d.rating) AS INTEGER) AS rating_band, COUNT(DISTINCT c.dealer_id) AS dealers,
  COUNT(*) AS total_cars, {_mean_cents('SUM(CAST(c.price AS DECIMAL(26,6)))', 'COUNT(c.price)')} AS avg_price
FROM clean c JOIN dealers d ON d.dealer_id = c.dealer_id
GROUP BY 1"""
)

STALE_LISTINGS_SQL = f"""WITH {_DEDUP_EVENTS}, {_TYPED_EVENTS},
last AS (SELECT listing_id, arg_max(kind, (event_time, event_id)) AS kind, MAX(event_time) AS last_event_time
         FROM typed GROUP BY 1),
offer AS (SELECT listing_id, arg_max(price, (event_time, event_id)) AS current_price FROM typed
          WHERE kind IN ('price_change', 'relisted') AND price IS NOT NULL GROUP BY 1),
seen AS (SELECT listing_id, MAX(scraped_at) AS last_scraped FROM car_listings GROUP BY 1),
newest AS (SELECT MAX(scraped_at) AS t FROM car_listings)
SELECT last.listing_id, offer.current_price, last.last_event_time, seen.last_scraped,
  (epoch_us(newest.t) - epoch_us(seen.last_scraped)) / 86400000000.0 AS days_since_scrape
FROM last LEFT JOIN offer USING (listing_id) JOIN seen USING (listing_id), newest
WHERE last.kind IN ('price_change', 'relisted')
  AND (epoch_us(newest.t) - epoch_us(seen.last_scraped)) / 86400000000.0 >= 30"""

# Export lines, each parsed alone. With a comma appended to every line, each
# field is one match ending in a comma: a quoted field (closed by a quote that
# is not followed by another quote, then any text up to the comma), a quoted
# field left open to the line end, an unquoted field, or an empty one. The
# comma is cut off each match afterwards.
_FIELDS = r"""list_transform(regexp_extract_all(value || ',',
  '"(?:[^"]|"")*"(?:[^",][^,]*)?,|"(?:[^"]|"")*,$|[^,"][^,]*,|,'), lambda m: left(m, length(m) - 1))"""

_UNQUOTE = r"""CASE WHEN starts_with(f, '"') THEN
    replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(f, '^"(?:[^"]|"")*"?(.*)$', 1)
  ELSE f END"""

_PARSED_LINES = f"""parsed AS (
  SELECT line_id, file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields,
    nullif(fields[1], '') AS make_name, nullif(fields[2], '') AS model_name, nullif(fields[3], '') AS price,
    nullif(fields[4], '') AS year, nullif(fields[5], '') AS city, nullif(fields[6], '') AS daysonmarket,
    nullif(fields[7], '') AS description
  FROM (SELECT line_id, file_name, line_no,
               list_transform(CASE WHEN value = '' THEN []::VARCHAR[] ELSE {_FIELDS} END,
                              lambda f: {_UNQUOTE}) AS fields
        FROM export_lines
        WHERE value <> 'make_name,model_name,price,year,city,daysonmarket,description') x
)"""

_LINE_NUMBERS = r"""typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(trim(price, E' \t\n\r\f\x0b') AS DOUBLE))
         THEN TRY_CAST(trim(price, E' \t\n\r\f\x0b') AS DOUBLE) END AS price_value,
    CASE WHEN regexp_full_match(daysonmarket, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND isfinite(TRY_CAST(trim(daysonmarket, E' \t\n\r\f\x0b') AS DOUBLE))
         THEN TRY_CAST(trim(daysonmarket, E' \t\n\r\f\x0b') AS DOUBLE) END AS days_value,
    CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year_value
  FROM parsed
)"""

PARSE_CSV_LINES_SQL = f"""WITH {_PARSED_LINES}
SELECT line_id, n_fields, make_name, model_name, price, year, city, daysonmarket, description FROM parsed"""

REJECT_MALFORMED_ROWS_SQL = f"""WITH {_PARSED_LINES}, {_LINE_NUMBERS}
SELECT line_id, make_name, model_name, price_value AS price, year_value AS year, city,
  days_value AS daysonmarket, description
FROM typed WHERE n_fields >= 7 AND price_value IS NOT NULL AND days_value IS NOT NULL"""

EXPORT_REJECTS_SQL = f"""WITH {_PARSED_LINES}, {_LINE_NUMBERS}
SELECT line_id, file_name, line_no,
  CASE WHEN n_fields < 7 THEN 'short' ELSE 'bad_number' END AS reason
FROM typed WHERE n_fields < 7 OR price_value IS NULL OR days_value IS NULL"""

CITY_YEAR_BAND_REPORT_FROM_EXPORT_SQL = f"""WITH {_PARSED_LINES}, {_LINE_NUMBERS},
clean AS (
  SELECT make_name, model_name, price_value AS price, year_value AS year, city,
         days_value AS daysonmarket, description
  FROM typed WHERE n_fields >= 7 AND price_value IS NOT NULL AND days_value IS NOT NULL
)
{_REPORT_BODY} SELECT * FROM report"""

CITY_SPELLING_VARIANTS_SQL = r"""SELECT city_key, list_sort(list(city)) AS variants, COUNT(*) AS variant_count,
  SUM(rows) AS rows
FROM (SELECT city, COUNT(*) AS rows,
             lower(upper(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g'))) AS city_key
      FROM car_listings WHERE city IS NOT NULL GROUP BY city) s
GROUP BY city_key HAVING COUNT(*) >= 2"""

ROWS_EQUAL_CLEAN = {
    "summary_sql_view": MAKE_MODEL_SUMMARY_SQL,
    "summary_catalog_table": MAKE_MODEL_SUMMARY_SQL,
    "parquet_roundtrip": MAKE_MODEL_SUMMARY_SQL,
}

RELISTING_PRICE_CHANGE_SQL = r"""WITH scrapes AS (
  SELECT vin, listing_id, scraped_at, ingested_at,
    CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?') THEN CAST(price AS DOUBLE) END AS price
  FROM car_listings WHERE vin NOT IN ('None', 'NULL', '')
), numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY vin, listing_id ORDER BY scraped_at, ingested_at, price NULLS FIRST) AS from_start,
    row_number() OVER (PARTITION BY vin, listing_id ORDER BY scraped_at DESC, ingested_at DESC, price NULLS FIRST) AS from_end
  FROM scrapes
)
SELECT n.vin, n.listing_id AS new_listing_id, o.listing_id AS old_listing_id, o.scraped_at AS old_last_scraped,
  n.scraped_at AS new_first_scraped, o.price AS old_price, n.price AS new_price, n.price - o.price AS price_change
FROM numbered n JOIN numbered o ON o.vin = n.vin AND o.from_end = 1 AND o.scraped_at < n.scraped_at
WHERE n.from_start = 1
QUALIFY row_number() OVER (PARTITION BY n.vin, n.listing_id ORDER BY o.scraped_at DESC, o.listing_id DESC) = 1"""

MARKET_PRICE_CHECK_SQL = f"""WITH cars AS (
  SELECT listing_id, make_name, model_name, year, price FROM ({CURRENT_LISTINGS_SQL}) c
  WHERE price IS NOT NULL AND year IS NOT NULL
), compared AS (
  SELECT *, COUNT(*) OVER car AS comparables, median(price) OVER car AS median_price,
    rank() OVER (PARTITION BY make_name, model_name, year ORDER BY price) - 1 AS cheaper
  FROM cars WINDOW car AS (PARTITION BY make_name, model_name, year)
)
SELECT *, price / NULLIF(median_price, 0) AS price_ratio FROM compared"""

DEALER_HISTORY_SQL = """WITH counting AS (
  SELECT * FROM dealer_changes
  QUALIFY row_number() OVER (PARTITION BY dealer_id, changed_at ORDER BY change_id DESC) = 1
), begins AS (
  SELECT * FROM counting
  WINDOW past AS (PARTITION BY dealer_id ORDER BY changed_at)
  QUALIFY row_number() OVER past = 1 OR lag(dealer_name) OVER past IS DISTINCT FROM dealer_name
    OR lag(city) OVER past IS DISTINCT FROM city OR lag(state) OVER past IS DISTINCT FROM state
    OR lag(rating) OVER past IS DISTINCT FROM rating
)
SELECT dealer_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY dealer_id ORDER BY changed_at) AS valid_to,
  dealer_name, city, state, rating FROM begins"""

LISTING_DEALER_AT_SCRAPE_SQL = _with_clean(
    f"""SELECT c.listing_id, c.scraped_at, c.make_name, c.model_name, c.price, c.dealer_id, d.dealer_name,
  d.city AS dealer_city, d.state AS dealer_state, d.rating AS dealer_rating
FROM clean c LEFT JOIN ({DEALER_HISTORY_SQL}) d ON d.dealer_id = c.dealer_id AND d.valid_from <= c.scraped_at
  AND (d.valid_to IS NULL OR c.scraped_at < d.valid_to)"""
)

SALES_LEDGER_SQL = f"""WITH events AS (
  SELECT *, lower(trim(event_type)) AS kind,
    CASE WHEN regexp_full_match(new_price, '[0-9]+(\\.[0-9]+)?') THEN CAST(new_price AS DOUBLE) END AS price
  FROM ({PRICE_EVENT_STREAM_DEDUP_SQL}) e
), prices AS (
  SELECT listing_id, event_time AS at, 1 AS is_event, event_id, NULL AS ingested_at, price
  FROM events WHERE kind IN ('price_change', 'relisted')
  UNION ALL
  SELECT listing_id, scraped_at, 0, NULL, ingested_at, price FROM ({TYPED_LISTINGS_SQL}) t
)
SELECT s.event_id, s.listing_id, s.event_time AS sold_at, c.make_name, c.model_name, c.year, c.city,
  p.price AS asking_price, p.at AS priced_at
FROM events s LEFT JOIN ({CURRENT_LISTINGS_SQL}) c ON c.listing_id = s.listing_id
LEFT JOIN prices p ON p.listing_id = s.listing_id AND p.at <= s.event_time AND p.price IS NOT NULL
WHERE s.kind = 'sold'
QUALIFY row_number() OVER (PARTITION BY s.event_id
  ORDER BY p.at DESC NULLS LAST, p.is_event DESC, p.event_id DESC, p.ingested_at DESC, p.price) = 1"""

DAILY_STOCK_BY_MAKE_SQL = f"""WITH {_DEDUP_EVENTS}, {_TYPED_EVENTS},
shows AS (
  SELECT listing_id, event_time AS shown_at, 1 AS is_event, event_id, kind IN ('price_change', 'relisted') AS offered FROM typed
  UNION ALL
  SELECT listing_id, scraped_at, 0, 0, TRUE FROM car_listings
), periods AS (
  SELECT listing_id, offered, CAST(shown_at AS DATE) AS first_day,
    CAST(lead(shown_at) OVER (PARTITION BY listing_id ORDER BY shown_at, is_event, event_id) AS DATE) AS next_day
  FROM shows
), days AS (
  SELECT CAST(unnest(generate_series((SELECT MIN(first_day) FROM periods), MAX(scraped_at), INTERVAL 1 DAY)) AS DATE) AS day
  FROM car_listings
)
SELECT day, make_name, COUNT(*) AS listings
FROM days JOIN periods ON first_day <= day AND (next_day IS NULL OR day < next_day)
JOIN ({CURRENT_LISTINGS_SQL}) c USING (listing_id)
WHERE offered GROUP BY day, make_name"""

MONTHLY_PRICE_INDEX_SQL = _with_clean(
    """, cells AS (
  SELECT CAST(date_trunc('month', scraped_at) AS DATE) AS month, make_name, model_name, year, COUNT(*) AS n, AVG(price) AS mean
  FROM clean WHERE price IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3, 4
), months AS (
  SELECT month, CAST(SUM(n) AS BIGINT) AS listings, lag(month) OVER (ORDER BY month) AS before FROM cells GROUP BY month
), ratios AS (
  SELECT m.month, m.listings, COUNT(old.n) AS matched_cells,
    SUM(old.n * new.mean) FILTER (WHERE old.n IS NOT NULL) / nullif(SUM(old.n * old.mean), 0) AS month_ratio
  FROM months m JOIN cells new ON new.month = m.month
  LEFT JOIN cells old ON old.month = m.before AND old.make_name = new.make_name AND old.model_name = new.model_name
    AND old.year = new.year
  GROUP BY m.month, m.listings
)
SELECT *, 100 * coalesce(product(month_ratio) OVER (ORDER BY month), 1) AS price_index FROM ratios"""
)

LISTING_PRICE_CUBE_SQL = _with_clean(
    f"""SELECT GROUPING(make_name) = 0 AS by_make, GROUPING(model_name) = 0 AS by_model, GROUPING(city) = 0 AS by_city,
  GROUPING(year) = 0 AS by_year, make_name, model_name, city, year, COUNT(*) AS total_cars,
  MIN(price) AS min_price, MAX(price) AS max_price,
  {_mean_cents('SUM(CAST(price AS DECIMAL(26,6)))', 'COUNT(price)')} AS avg_price
FROM clean
GROUP BY GROUPING SETS ((), (make_name), (make_name, model_name)), GROUPING SETS ((), (city)), GROUPING SETS ((), (year))"""
)

MAKE_DISTINCTIVE_WORDS_SQL = f"""WITH {_CATALOG_KEYS},
cars AS (
  SELECT listing_id, make_id, catalog_make, list_distinct({_WORDS}) AS words FROM ({CURRENT_LISTINGS_SQL}) c
  JOIN names ON lower({_STRIP}) = match_key
),
makes AS (SELECT make_id, catalog_make, COUNT(*) AS n, (SELECT COUNT(*) FROM cars) - COUNT(*) AS others FROM cars GROUP BY 1, 2),
used AS (SELECT make_id, word, COUNT(*) AS a FROM (SELECT make_id, unnest(words) AS word FROM cars) u GROUP BY 1, 2),
compared AS (SELECT *, SUM(a) OVER (PARTITION BY word) - a AS b FROM used JOIN makes USING (make_id))
SELECT make_id, catalog_make, CAST(row_number() OVER (PARTITION BY make_id ORDER BY lead DESC, word) AS INTEGER) AS rank, word,
  a AS listings, a / n AS share, CASE WHEN others = 0 THEN 0 ELSE b / others END AS other_share
FROM (SELECT *, CASE WHEN others = 0 THEN a ELSE CAST(a AS HUGEINT) * others - CAST(b AS HUGEINT) * n END AS lead FROM compared) l
WHERE lead > 0
QUALIFY row_number() OVER (PARTITION BY make_id ORDER BY lead DESC, word) <= 10"""

# The distance in DuckDB counts bytes, so letters are compared one by one here.
MAKE_SPELLING_SUGGESTIONS_SQL = r"""WITH RECURSIVE names AS (
  SELECT make_id, make_name AS catalog_make, lower(unnest(list_prepend(make_name, aliases))) AS name FROM make_catalog
), spellings AS (
  SELECT make_name AS raw_make, COUNT(*) AS rows, lower(regexp_replace(make_name, '^\s+|\s+$', '', 'g')) AS typed
  FROM car_listings WHERE make_name NOT IN ('None', 'NULL', '') GROUP BY make_name
), unknown AS (SELECT * FROM spellings WHERE typed NOT IN (SELECT name FROM names)),
-- Rows of the usual table of distances: entry j is that of the first i - 1 letters typed to the first j - 1 of the name.
distances AS (
  SELECT typed, name, 0 AS i, range(length(name) + 1) AS costs
  FROM (SELECT DISTINCT typed, name FROM unknown, names WHERE abs(length(typed) - length(name)) <= 2) pairs
  UNION ALL
  SELECT typed, name, i + 1, list_reduce(
      list_prepend([i + 1], list_transform(range(1, length(name) + 1), lambda j: [least(
        costs[j + 1] + 1, costs[j] + CASE WHEN typed[i + 1] = name[j] THEN 0 ELSE 1 END)])),
      lambda done, cost: list_append(done, least(cost[1], done[-1] + 1)))
  FROM distances WHERE i < length(typed)
), closest AS (
  SELECT typed, min((costs[-1], make_id, catalog_make)) AS best
  FROM distances JOIN names USING (name) WHERE i = length(typed) AND costs[-1] <= 2 GROUP BY typed
)
SELECT raw_make, rows, best[2] AS make_id, best[3] AS catalog_make, CAST(best[1] AS INTEGER) AS edits
FROM unknown LEFT JOIN closest USING (typed)"""

OFFERS_AFTER_SALE_SQL = f"""WITH {_DEDUP_EVENTS}, {_TYPED_EVENTS}
SELECT DISTINCT event_id, listing_id, event_time AS sold_at, scraped_at
FROM typed JOIN car_listings USING (listing_id)
WHERE kind = 'sold' AND scraped_at > event_time AND scraped_at <= event_time + INTERVAL 30 DAY
  AND received_at <= event_time + INTERVAL 30 DAY AND ingested_at <= scraped_at + INTERVAL 30 DAY"""

LISTING_SILENCE_ALERTS_SQL = """SELECT listing_id, scraped_at AS silent_since, scraped_at + INTERVAL 30 DAY AS alert_at, seen_again_at
FROM (SELECT *, lead(scraped_at) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS seen_again_at
      FROM (SELECT DISTINCT listing_id, scraped_at FROM car_listings) s) n
WHERE (seen_again_at IS NULL OR seen_again_at > scraped_at + INTERVAL 30 DAY)
  AND scraped_at + INTERVAL 30 DAY < (SELECT MAX(scraped_at) FROM car_listings)"""

DEALER_SCRAPE_VISITS_SQL = """WITH scrapes AS (
  SELECT dealer_id, listing_id, scraped_at,
    coalesce(scraped_at - lag(scraped_at) OVER past > INTERVAL 24 HOUR, TRUE) AS begins
  FROM car_listings WHERE dealer_id IS NOT NULL WINDOW past AS (PARTITION BY dealer_id ORDER BY scraped_at)
), numbered AS (
  SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY dealer_id ORDER BY scraped_at) AS visit FROM scrapes
)
SELECT dealer_id, MIN(scraped_at) AS visit_start, MAX(scraped_at) AS visit_end, COUNT(*) AS scrapes,
  COUNT(DISTINCT listing_id) AS listings
FROM numbered GROUP BY dealer_id, visit"""

MILEAGE_ROLLBACKS_SQL = r"""WITH readings AS (
  SELECT DISTINCT vin, listing_id, scraped_at, CAST(replace(regexp_extract(mileage, '^[0-9,]+'), ',', '') AS BIGINT) AS mileage
  FROM car_listings
  WHERE vin NOT IN ('None', 'NULL', '') AND regexp_full_match(mileage, '([0-9]{1,9}|[0-9]{1,3}(,[0-9]{3}){1,2})( mi)?')
)
SELECT *, highest_before - mileage AS rolled_back
FROM (SELECT *, (SELECT MAX(mileage) FROM readings e WHERE e.vin = r.vin AND e.scraped_at < r.scraped_at) AS highest_before
      FROM readings r) h
WHERE mileage < highest_before"""

SHARE_STILL_UNSOLD_SQL = f"""WITH {_DEDUP_EVENTS}, {_TYPED_EVENTS},
first_seen AS (SELECT listing_id, MIN(scraped_at) AS first_seen FROM car_listings GROUP BY 1),
followed AS (
  SELECT make_name, kind, epoch_us(coalesce(event_time, (SELECT MAX(scraped_at) FROM car_listings))) - epoch_us(first_seen) AS micros
  FROM ({CURRENT_LISTINGS_SQL}) c JOIN first_seen USING (listing_id)
  LEFT JOIN typed ON typed.listing_id = c.listing_id AND kind IN ('sold', 'delisted') AND event_time >= first_seen
  QUALIFY row_number() OVER (PARTITION BY c.listing_id ORDER BY event_time, kind DESC) = 1
), days AS (SELECT make_name, micros // 86400000000 AS days, coalesce(kind = 'sold', FALSE) AS sold FROM followed),
sales AS (
  SELECT make_name, days, SUM(COUNT(*)) OVER (PARTITION BY make_name ORDER BY days DESC) AS at_risk, COUNT(*) FILTER (WHERE sold) AS sold
  FROM days GROUP BY make_name, days
)
SELECT *, product(1 - sold / at_risk) OVER (PARTITION BY make_name ORDER BY days) AS share_unsold FROM sales WHERE sold > 0"""

WORD_PRICE_PREMIUM_SQL = f"""WITH rated AS (
  SELECT listing_id, price_ratio, list_distinct({_WORDS}) AS words
  FROM ({MARKET_PRICE_CHECK_SQL}) m JOIN ({CURRENT_LISTINGS_SQL}) c USING (listing_id)
  WHERE comparables >= 2 AND price_ratio IS NOT NULL
), used AS (SELECT word, COUNT(*) AS listings, SUM(price_ratio) AS total
            FROM (SELECT unnest(words) AS word, price_ratio FROM rated) u GROUP BY word),
everyone AS (SELECT COUNT(*) AS n, SUM(price_ratio) AS total FROM rated),
compared AS (
  SELECT word, listings, used.total / listings AS ratio_with,
    (everyone.total - used.total) / nullif(n - listings, 0) AS ratio_without FROM used, everyone
)
SELECT *, ratio_with / nullif(ratio_without, 0) AS premium FROM compared"""

QUERIES = {
    "clean_listings": CLEAN_LISTINGS_SQL,
    "make_model_summary": MAKE_MODEL_SUMMARY_SQL,
    "model_counts": MODEL_COUNTS_SQL,
    "model_price_range": MODEL_PRICE_RANGE_SQL,
    "model_avg_price": MODEL_AVG_PRICE_SQL,
    "model_years": MODEL_YEARS_SQL,
    "summary_head": SUMMARY_HEAD_SQL,
    "segment_days": SEGMENT_DAYS_SQL,
    "segment_term_counts": SEGMENT_TERM_COUNTS_SQL,
    "segment_top_words": SEGMENT_TOP_WORDS_SQL,
    "city_year_band_report": CITY_YEAR_BAND_REPORT_SQL,
    "report_preview": REPORT_PREVIEW_SQL,
    "row_count": ROW_COUNT_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "sentinel_profile": SENTINEL_PROFILE_SQL,
    "validate_price": VALIDATE_PRICE_SQL,
    "validate_year": VALIDATE_YEAR_SQL,
    "cast_columns": CAST_COLUMNS_SQL,
    "project_listings": PROJECT_LISTINGS_SQL,
    "normalize_nulls": NORMALIZE_NULLS_SQL,
    "require_keys": REQUIRE_KEYS_SQL,
    "reject_numeric_models": REJECT_NUMERIC_MODELS_SQL,
    "reject_noise_models": REJECT_NOISE_MODELS_SQL,
    "price_bands": PRICE_BANDS_SQL,
    "tokenize": TOKENIZE_SQL,
    "keyed_sample_rows": KEYED_SAMPLE_ROWS_SQL,
    "keyed_sampled_summaries": KEYED_SAMPLED_SUMMARIES_SQL,
    "clean_quarantine": CLEAN_QUARANTINE_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "listing_dedup_latest": LISTING_DEDUP_LATEST_SQL,
    "make_model_summary_current": MAKE_MODEL_SUMMARY_CURRENT_SQL,
    "vin_relisting_groups": VIN_RELISTING_GROUPS_SQL,
    "orphan_dealer_refs": ORPHAN_DEALER_REFS_SQL,
    "dealer_inventory_summary": DEALER_INVENTORY_SUMMARY_SQL,
    "drop_header_lines": DROP_HEADER_LINES_SQL,
    "inspect_table": INSPECT_TABLE_SQL,
    "listing_price_history": LISTING_PRICE_HISTORY_SQL,
    "sold_time_to_sale": SOLD_TIME_TO_SALE_SQL,
    "drop_sparse_columns": DROP_SPARSE_COLUMNS_SQL,
    "make_catalog_match": MAKE_CATALOG_MATCH_SQL,
    "catalog_make_summary": CATALOG_MAKE_SUMMARY_SQL,
    "dealer_rating_price": DEALER_RATING_PRICE_SQL,
    "stale_listings": STALE_LISTINGS_SQL,
    "parse_csv_lines": PARSE_CSV_LINES_SQL,
    "city_spelling_variants": CITY_SPELLING_VARIANTS_SQL,
    "reject_malformed_rows": REJECT_MALFORMED_ROWS_SQL,
    "export_rejects": EXPORT_REJECTS_SQL,
    "city_year_band_report_from_export": CITY_YEAR_BAND_REPORT_FROM_EXPORT_SQL,
    "csv_multiline_scan": CSV_MULTILINE_SCAN_SQL,
    "csv_roundtrip": CSV_ROUNDTRIP_SQL,
    "text_glob_scan": TEXT_GLOB_SCAN_SQL,
    **ROWS_EQUAL_CLEAN,
    "relisting_price_change": RELISTING_PRICE_CHANGE_SQL,
    "market_price_check": MARKET_PRICE_CHECK_SQL,
    "sales_ledger": SALES_LEDGER_SQL,
    "listing_dealer_at_scrape": LISTING_DEALER_AT_SCRAPE_SQL,
    "daily_stock_by_make": DAILY_STOCK_BY_MAKE_SQL,
    "monthly_price_index": MONTHLY_PRICE_INDEX_SQL,
    "listing_price_cube": LISTING_PRICE_CUBE_SQL,
    "make_distinctive_words": MAKE_DISTINCTIVE_WORDS_SQL,
    "make_spelling_suggestions": MAKE_SPELLING_SUGGESTIONS_SQL,
    "mileage_rollbacks": MILEAGE_ROLLBACKS_SQL,
    "share_still_unsold": SHARE_STILL_UNSOLD_SQL,
    "word_price_premium": WORD_PRICE_PREMIUM_SQL,
}

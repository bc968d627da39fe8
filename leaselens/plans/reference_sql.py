"""Reference SQL (DuckDB dialect) stating what the history and report queries return.

Each constant is a complete query over the stored tables registered as views under their
own names (``complexes``, ``scrape_v1``, ``scrape_v2``, ``scrape_v3``). The tests run these
in DuckDB and compare them with the Spark jobs; they share no code with the jobs beyond the
rule constants (keywords, filler phrases) that both must agree on.
"""

from __future__ import annotations

from leaselens.functions.offers import FILLER_LITERAL, FILLER_WITH_NEXT_CHAR, NUMBER_WORDS, OFFER_KEYWORDS

STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _strip(x: str) -> str:
    return STRIP.format(x=x)


def _normalize(col: str) -> str:
    x = f"lower({col})"
    for phrase in FILLER_WITH_NEXT_CHAR:
        x = f"regexp_replace({x}, '{phrase}[^\\n]', '', 'g')"
    for phrase in FILLER_LITERAL:
        x = f"replace({x}, '{phrase}', '')"
    for word, digit in NUMBER_WORDS:
        x = f"replace({x}, '{word}', '{digit}')"
    return _strip(x)


def _amount(keyword: str) -> str:
    pattern = f"(\\S+\\W){{1,2}}{keyword}"
    raw = f"regexp_extract(clean_offer, '{pattern}', 1)"
    text = _strip(f"replace(replace({raw}, '$', ''), '\"', '')")
    number = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]*)?$|^\.[0-9]+$"
    return (f"CASE WHEN regexp_matches(clean_offer, '{pattern}') AND regexp_matches({text}, '{number}') "
            f"THEN CAST(replace({text}, ',', '') AS DOUBLE) END")


def _dictionary_ctes(source: str) -> str:
    amounts = ",\n    ".join(f"{_amount(k)} AS a{i}" for i, (k, _) in enumerate(OFFER_KEYWORDS))
    month_terms, move_terms, any_terms = [], [], []
    for i, (_k, kind) in enumerate(OFFER_KEYWORDS):
        any_terms.append(f"a{i} IS NOT NULL")
        if kind == "months":
            month_terms.append(f"coalesce(a{i}, 0.0)")
        elif kind == "weeks":
            month_terms.append(f"coalesce(a{i} * 12 / 52, 0.0)")
        else:
            move_terms.append(f"coalesce(a{i}, 0.0)")
    month = month_terms[0]
    for t in month_terms[1:]:
        month = f"({month} + {t})"
    move = move_terms[0]
    for t in move_terms[1:]:
        move = f"({move} + {t})"
    return f"""
offers_distinct AS (SELECT DISTINCT special_offer FROM {source} WHERE special_offer IS NOT NULL),
normalized AS (SELECT special_offer, {_normalize('special_offer')} AS clean_offer FROM offers_distinct),
terms_wide AS (SELECT special_offer, clean_offer,
    {amounts}
  FROM normalized),
dictionary AS (
  SELECT special_offer, CAST({month} AS DOUBLE) AS month_discount, CAST({move} AS DOUBLE) AS move_in_discount
  FROM terms_wide WHERE {' OR '.join(any_terms)})"""


UNIFIED_CTE_BODY = """
  SELECT price, lease_term, beds, baths, sq_ft, floor, move_in_date, amenity, url, building_id, unit_id,
         CAST(NULL AS VARCHAR) AS special_offer, day_recorded, est_vacancy, unique_id, line_no,
         CAST(1 AS INTEGER) AS file_version
  FROM scrape_v1
  UNION ALL
  SELECT price, lease_term, beds, baths, sq_ft, floor, move_in_date, amenity, url, building_id, unit_id,
         special_offer, day_recorded, est_vacancy, unique_id, line_no, CAST(2 AS INTEGER)
  FROM scrape_v2
  UNION ALL
  SELECT TRY_CAST(c01 AS BIGINT), TRY_CAST(c02 AS BIGINT), TRY_CAST(c03 AS BIGINT), TRY_CAST(c04 AS DOUBLE),
         TRY_CAST(c05 AS BIGINT), c06, c07,
         CASE WHEN c08 IS NOT NULL THEN list_transform(
             regexp_extract_all(c08, '''([^'']*)''|"([^"]*)"'), lambda w: w[2:-2]) END,
         c09, c10, c11, c12, TRY_CAST(c13 AS DATE), TRY_CAST(c14 AS DOUBLE), c15, line_no, CAST(3 AS INTEGER)
  FROM scrape_v3
  WHERE {v3_filter}
"""

UNIFIED_CTE = "unified AS (" + UNIFIED_CTE_BODY.format(
    v3_filter="TRY_CAST(c13 AS DATE) IS DISTINCT FROM DATE '2022-01-07'") + ")"
UNIFIED_ALL_DAYS_CTE = "unified AS (" + UNIFIED_CTE_BODY.format(v3_filter="TRUE") + ")"

CLEAN_IDS_CTE = f"""
clean_ids AS (
  SELECT * REPLACE ({_strip('unique_id')} AS unique_id) FROM unified
  WHERE unique_id IS NOT NULL AND NOT contains({_strip('unique_id')}, 'E+'))"""

KEPT_CTE = """
kept AS (
  SELECT * FROM clean_ids WHERE move_in_date IS NULL OR move_in_date NOT IN ('Walk-up', 'Level'))"""

MOVE_IN_EXPR = ("CASE WHEN regexp_full_match(move_in_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                "THEN CAST(try_strptime(move_in_date, '%m/%d/%Y') AS DATE) END")

COST_VALID = "price IS NOT NULL AND lease_term IS NOT NULL AND lease_term <> 0"
TOTAL_EXPR = "CAST(price AS DOUBLE) * (CAST(lease_term AS DOUBLE) - month_discount) - move_in_discount"

CURATED_COLUMNS_SQL = """price, lease_term, beds, baths, sq_ft, floor, move_in_date, amenity, url, building_id,
  unit_id, special_offer, day_recorded, est_vacancy, unique_id, line_no, file_version, month_discount,
  move_in_discount, total_cost, true_monthly_cost, days_till_available, min_price, min_price_delta,
  apartment_name, city, address"""

CURATED_CTES = f"""{UNIFIED_CTE},{CLEAN_IDS_CTE},{KEPT_CTE},{_dictionary_ctes('kept')},
costed AS (
  SELECT k.* REPLACE ({MOVE_IN_EXPR} AS move_in_date),
         coalesce(d.month_discount, 0.0) AS month_discount, coalesce(d.move_in_discount, 0.0) AS move_in_discount
  FROM kept k LEFT JOIN dictionary d ON k.special_offer = d.special_offer),
costed2 AS (
  SELECT *, CASE WHEN {COST_VALID} THEN {TOTAL_EXPR} END AS total_cost,
         CASE WHEN {COST_VALID} THEN ({TOTAL_EXPR}) / CAST(lease_term AS DOUBLE) END AS true_monthly_cost,
         CAST(move_in_date - day_recorded AS INTEGER) AS days_till_available,
         min(price) OVER (PARTITION BY unique_id) AS min_price
  FROM costed),
curated AS (
  SELECT {CURATED_COLUMNS_SQL.replace('min_price_delta', 'price - min_price AS min_price_delta')
          .replace('apartment_name, city, address', 'c.apartment_name, c.city, c.address')
          .replace('url,', 'k.url,', 1)}
  FROM costed2 k LEFT JOIN complexes c ON k.url = c.url)"""

OBS_ORDER_SQL = ("day_recorded NULLS LAST, url NULLS LAST, file_version NULLS LAST, line_no NULLS LAST, "
                 "apartment_name NULLS LAST, city NULLS LAST, address NULLS LAST")

CHANGES_CTE = f"""
changes AS (
  SELECT *, CAST(coalesce(price - lag(price) OVER w, 0) AS BIGINT) AS dif,
         CAST(row_number() OVER w AS BIGINT) AS days_recorded
  FROM curated
  WHERE day_recorded > DATE '2021-12-31' AND floor IS NOT NULL AND regexp_full_match(floor, '[\\w\\d_-]*')
  WINDOW w AS (PARTITION BY unique_id ORDER BY {OBS_ORDER_SQL}))"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


UNIFY_SNAPSHOT_GENERATIONS_SQL = _with(UNIFIED_CTE, "SELECT * FROM unified")

LOAD_COMPLEX_CATALOG_SQL = f"""
SELECT url, units, {_strip('apartment_name')} AS apartment_name, city, address,
       count(*) OVER (PARTITION BY url) AS url_count, coalesce(units > 0, false) AS units_usable
FROM complexes"""

CORRUPT_ID_ROWS_SQL = _with(UNIFIED_CTE, f"""
SELECT file_version, line_no, url, day_recorded, unique_id,
       CASE WHEN unique_id IS NULL THEN 'missing' ELSE 'scientific' END AS reason
FROM unified WHERE unique_id IS NULL OR contains({_strip('unique_id')}, 'E+')""")

OFFER_FREQUENCY_SQL = _with(f"{UNIFIED_CTE},{CLEAN_IDS_CTE}", """
SELECT special_offer, listings,
       CAST(row_number() OVER (ORDER BY listings DESC, special_offer ASC) AS INTEGER) AS position
FROM (SELECT special_offer, count(*) AS listings FROM clean_ids WHERE special_offer IS NOT NULL GROUP BY 1)""")

_OFFER_BASE = f"{UNIFIED_CTE},{CLEAN_IDS_CTE},{_dictionary_ctes('clean_ids')}"

NORMALIZE_OFFER_TEXT_SQL = _with(_OFFER_BASE, "SELECT special_offer, clean_offer FROM normalized")

OFFER_TERMS_SQL = _with(_OFFER_BASE, "\nUNION ALL\n".join(
    f"SELECT special_offer, '{k}' AS keyword, a{i} AS amount, '{kind}' AS kind FROM terms_wide WHERE a{i} IS NOT NULL"
    for i, (k, kind) in enumerate(OFFER_KEYWORDS)))

OFFER_DISCOUNTS_SQL = _with(_OFFER_BASE, "SELECT * FROM dictionary")

EFFECTIVE_RENT_SQL = _with(_OFFER_BASE, f"""
SELECT file_version, line_no, price, lease_term, month_discount, move_in_discount,
       CASE WHEN {COST_VALID} THEN {TOTAL_EXPR} END AS total_cost,
       CASE WHEN {COST_VALID} THEN ({TOTAL_EXPR}) / CAST(lease_term AS DOUBLE) END AS true_monthly_cost
FROM (SELECT u.*, coalesce(d.month_discount, 0.0) AS month_discount, coalesce(d.move_in_discount, 0.0) AS move_in_discount
      FROM unified u LEFT JOIN dictionary d ON u.special_offer = d.special_offer)""")

MOVE_IN_SCHEDULE_SQL = _with(f"{UNIFIED_CTE},{CLEAN_IDS_CTE},{KEPT_CTE}", f"""
SELECT file_version, line_no, move_in, day_recorded, CAST(move_in - day_recorded AS INTEGER) AS days_till_available
FROM (SELECT *, {MOVE_IN_EXPR} AS move_in FROM kept)""")

UNIT_MIN_PRICE_SQL = _with(f"{UNIFIED_CTE},{CLEAN_IDS_CTE},{KEPT_CTE}", """
SELECT unique_id, min(price) AS min_price, count(*) AS observations, min(day_recorded) AS first_day,
       max(day_recorded) AS last_day
FROM kept GROUP BY unique_id""")

LISTINGS_WITHOUT_CATALOG_SQL = _with(UNIFIED_CTE, """
SELECT url, count(*) AS listings, min(day_recorded) AS first_day, max(day_recorded) AS last_day
FROM unified WHERE url NOT IN (SELECT url FROM complexes WHERE url IS NOT NULL) OR url IS NULL
GROUP BY url""")

DUPLICATE_DAY_AUDIT_SQL = _with(UNIFIED_ALL_DAYS_CTE, """
, per_day AS (SELECT day_recorded, list_sort(list_distinct(list(file_version))) AS file_versions, count(*) AS rows
              FROM unified GROUP BY day_recorded),
distinct_rows AS (SELECT day_recorded, count(*) AS distinct_rows FROM (
    SELECT DISTINCT price, lease_term, beds, baths, sq_ft, floor, move_in_date, amenity, url, building_id, unit_id,
           special_offer, day_recorded, est_vacancy, unique_id FROM unified) GROUP BY day_recorded)
SELECT p.day_recorded, p.file_versions, p.rows, p.rows - r.distinct_rows AS repeated_rows,
       len(p.file_versions) > 1 OR p.rows - r.distinct_rows > 0 AS suspect
FROM per_day p LEFT JOIN distinct_rows r ON p.day_recorded IS NOT DISTINCT FROM r.day_recorded""")

CURATE_LISTING_HISTORY_SQL = _with(CURATED_CTES, "SELECT * FROM curated")

PRICE_CHANGE_HISTORY_SQL = _with(CURATED_CTES + "," + CHANGES_CTE, f"""
SELECT unique_id, day_recorded, url, file_version, line_no, price, dif, days_recorded,
       {', '.join(c.strip() for c in CURATED_COLUMNS_SQL.replace(chr(10), ' ').split(',')
                  if c.strip() not in ('unique_id', 'day_recorded', 'url', 'file_version', 'line_no', 'price'))}
FROM changes""")

DC_TREND_CTE = """
trend AS (
  SELECT day_recorded, beds, avg(price) AS avg_price, count(*) AS listings FROM curated
  WHERE city = 'Washington DC' AND day_recorded IS NOT NULL AND beds IS NOT NULL GROUP BY day_recorded, beds)"""

AVG_RENT_BY_DAY_BEDS_SQL = _with(CURATED_CTES + "," + DC_TREND_CTE, "SELECT * FROM trend")

RENT_TREND_REPORT_SQL = _with(CURATED_CTES + "," + DC_TREND_CTE, """
SELECT CAST(row_number() OVER (ORDER BY day_recorded, beds) AS BIGINT) AS frame, day_recorded, beds, avg_price,
       strftime(day_recorded, '%B %Y') AS as_of_month,
       min(day_recorded) OVER () AS first_day, max(day_recorded) OVER () AS last_day,
       max(avg_price) OVER () AS max_avg_price
FROM trend""")

MONTHS_COVERED_SQL = _with(CURATED_CTES + "," + DC_TREND_CTE, """
SELECT month_label, first_day, CAST(row_number() OVER (ORDER BY first_day, month_label) AS INTEGER) AS position
FROM (SELECT strftime(day_recorded, '%b-%Y') AS month_label, min(day_recorded) AS first_day FROM trend GROUP BY 1)""")

TREND_PREFIX_SQL = _with(CURATED_CTES + "," + DC_TREND_CTE, """
, framed AS (SELECT CAST(row_number() OVER (ORDER BY day_recorded, beds) AS INTEGER) AS position,
                    day_recorded, beds, avg_price FROM trend)
SELECT position, day_recorded, beds, avg_price,
       strftime(max(day_recorded) OVER (), '%B %Y') AS as_of_month
FROM framed WHERE position <= 11""".replace("\n, framed", ", framed", 1))

HISTORY_BOUNDS_SQL = _with(CURATED_CTES + "," + CHANGES_CTE, """
SELECT 'history' AS view, min(day_recorded) AS first_day, max(day_recorded) AS last_day, max(price) AS max_price,
       count(*) AS rows FROM curated
UNION ALL
SELECT 'modelling', min(day_recorded), max(day_recorded), max(price), count(*) FROM changes""")

UNIT_HISTORY_SQL = _with(CURATED_CTES, """
, target AS (SELECT unique_id FROM curated WHERE unique_id IS NOT NULL GROUP BY unique_id
             ORDER BY count(*) DESC, unique_id ASC LIMIT 1)
SELECT file_version, line_no, day_recorded, price, move_in_date, est_vacancy
FROM curated WHERE unique_id = (SELECT unique_id FROM target)""".replace("\n, target", ", target", 1))

DEALS_CTE = """
deals AS (
  SELECT * FROM curated
  WHERE city = 'Washington DC' AND beds > 0 AND price < 1950
    AND day_recorded = (SELECT max(day_recorded) FROM curated))"""

FIND_DEALS_SQL = _with(CURATED_CTES + "," + DEALS_CTE, """
SELECT file_version, line_no, unique_id, apartment_name, beds, price, true_monthly_cost, est_vacancy FROM deals""")

COMPLEX_VACANCY_SERIES_SQL = _with(CURATED_CTES + "," + DEALS_CTE, """
SELECT apartment_name, day_recorded, avg(est_vacancy) AS est_vacancy, count(*) AS listings
FROM deals WHERE apartment_name IS NOT NULL GROUP BY apartment_name, day_recorded""")

VACANCY_PREMIUM_POINTS_SQL = _with(CURATED_CTES, """
SELECT est_vacancy, min_price_delta, count(*) AS n FROM curated
WHERE est_vacancy IS NOT NULL AND min_price_delta IS NOT NULL GROUP BY est_vacancy, min_price_delta""")


def _pearson_sql() -> str:
    x = "CASE WHEN est_vacancy IS NOT NULL AND min_price_delta IS NOT NULL THEN est_vacancy END"
    y = "CASE WHEN est_vacancy IS NOT NULL AND min_price_delta IS NOT NULL THEN CAST(min_price_delta AS DOUBLE) END"
    return (f"count({x}) AS pairs, CASE WHEN count({x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS correlation")


VACANCY_PRICE_CORRELATION_SQL = _with(CURATED_CTES, f"""
SELECT {_pearson_sql()} FROM curated WHERE apartment_name = 'Harborview Towers'""")

COMPLEX_VACANCY_PRICE_CORRELATIONS_SQL = _with(CURATED_CTES, f"""
SELECT url, min(apartment_name) AS apartment_name, {_pearson_sql()} FROM curated GROUP BY url""")

UNIT_PRICE_SERIES_SQL = _with(CURATED_CTES, """
SELECT unique_id, day_recorded, avg(price) AS price FROM curated
WHERE apartment_name = 'Harborview Towers' GROUP BY unique_id, day_recorded""")

UNIT_LISTING_SPELLS_SQL = _with(CURATED_CTES, f"""
, moves AS (
  SELECT unique_id, day_recorded, price,
         CASE WHEN price IS NOT NULL AND lag(price) OVER w IS NOT NULL AND price <> lag(price) OVER w THEN 1 ELSE 0 END
           AS moved
  FROM curated WINDOW w AS (PARTITION BY unique_id ORDER BY {OBS_ORDER_SQL})),
days AS (SELECT DISTINCT unique_id, day_recorded FROM curated WHERE day_recorded IS NOT NULL),
day_gaps AS (
  SELECT unique_id, count(*) AS days_listed,
         sum(CASE WHEN day_recorded - prev_day > 1 THEN 1 ELSE 0 END) AS gaps
  FROM (SELECT *, lag(day_recorded) OVER (PARTITION BY unique_id ORDER BY day_recorded) AS prev_day FROM days)
  GROUP BY unique_id)
SELECT m.unique_id, min(day_recorded) AS first_day, max(day_recorded) AS last_day,
       CAST(coalesce(any_value(g.days_listed), 0) AS BIGINT) AS days_listed,
       CAST(coalesce(any_value(g.gaps), 0) AS BIGINT) AS gaps,
       count(*) AS observations, CAST(sum(moved) AS BIGINT) AS price_changes,
       min(price) AS min_price, max(price) AS max_price
FROM moves m LEFT JOIN day_gaps g ON m.unique_id = g.unique_id
GROUP BY m.unique_id""".replace("\n, moves", ", moves", 1))

DAILY_PRICE_MOVES_SQL = _with(CURATED_CTES + "," + CHANGES_CTE, """
SELECT city, day_recorded, count(*) AS rows,
       count(*) FILTER (WHERE days_recorded = 1) AS first_seen,
       count(*) FILTER (WHERE dif > 0) AS ups,
       count(*) FILTER (WHERE dif < 0) AS downs,
       count(*) FILTER (WHERE dif = 0 AND days_recorded > 1) AS unchanged,
       avg(CASE WHEN days_recorded > 1 THEN dif END) AS mean_move
FROM changes WHERE city IS NOT NULL GROUP BY city, day_recorded""")

OFFER_PREVALENCE_BY_CITY_DAY_SQL = _with(CURATED_CTES, """
SELECT city, day_recorded, count(*) AS listings, count(special_offer) AS with_offer,
       count(special_offer) / count(*) AS offer_share,
       avg(month_discount) AS avg_month_discount, avg(move_in_discount) AS avg_move_in_discount
FROM curated WHERE city IS NOT NULL GROUP BY city, day_recorded""")

BEST_DAY_TO_SIGN_SQL = _with(CURATED_CTES, """
, priced AS (SELECT unique_id, day_recorded, true_monthly_cost,
                    min(true_monthly_cost) OVER (PARTITION BY unique_id) AS best_cost
             FROM curated WHERE true_monthly_cost IS NOT NULL),
best AS (SELECT unique_id, min(day_recorded) AS best_day FROM priced WHERE true_monthly_cost = best_cost
         GROUP BY unique_id)
SELECT weekday, units, units / sum(units) OVER () AS share
FROM (SELECT strftime(best_day, '%A') AS weekday, count(*) AS units FROM best GROUP BY 1)""".replace(
    "\n, priced", ", priced", 1))

EFFECTIVE_RENT_BY_CITY_MONTH_SQL = _with(CURATED_CTES, """
SELECT city, CAST(date_trunc('month', day_recorded) AS DATE) AS month, beds, count(*) AS listings,
       avg(price) AS avg_price, avg(true_monthly_cost) AS avg_true_monthly_cost
FROM curated WHERE city IS NOT NULL AND beds IS NOT NULL GROUP BY 1, 2, 3""")

COMPLEX_DAILY_SUMMARY_SQL = _with(CURATED_CTES, """
SELECT url, day_recorded, min(apartment_name) AS apartment_name, min(city) AS city, count(*) AS listings,
       count(DISTINCT unique_id) AS units_listed, avg(price) AS avg_price,
       avg(true_monthly_cost) AS avg_true_monthly_cost, avg(est_vacancy) AS avg_est_vacancy,
       count(special_offer) AS with_offer
FROM curated GROUP BY url, day_recorded""")

UNIT_ID_VARIANTS_SQL = _with(CURATED_CTES, f"""
, rows AS (SELECT url, {_strip('building_id')} AS building_id, {_strip('unit_id')} AS unit_id, sq_ft, unique_id,
                  day_recorded FROM curated WHERE building_id IS NOT NULL AND unit_id IS NOT NULL)
SELECT url, building_id, unit_id, sq_ft, count(DISTINCT unique_id) AS ids_seen,
       list_sort(list_distinct(list(unique_id))) AS unique_ids,
       min(day_recorded) AS first_day, max(day_recorded) AS last_day
FROM rows GROUP BY url, building_id, unit_id, sq_ft
HAVING count(DISTINCT unique_id) >= 1""".replace("\n, rows", ", rows", 1))

WEEKDAY_PRICE_INDEX_SQL = _with(CURATED_CTES, """
, priced AS (SELECT *, avg(price) OVER (PARTITION BY unique_id) AS unit_mean FROM curated
             WHERE price IS NOT NULL AND unique_id IS NOT NULL)
SELECT strftime(day_recorded, '%A') AS weekday, count(*) AS listings,
       round(avg(price / unit_mean), 6) AS price_index
FROM priced WHERE unit_mean > 0 GROUP BY 1""".replace("\n, priced", ", priced", 1))

DUPLICATE_PAGE_FETCHES_SQL = """
SELECT url, day_recorded, count(*) AS fetches,
       arg_max(page_id, (fetched_at, page_id)) AS kept_page_id,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM listing_pages GROUP BY url, day_recorded HAVING count(*) >= 2"""

PAGES_OUTSIDE_CATALOG_SQL = """
SELECT page_id, url, day_recorded, fetched_at FROM listing_pages p
WHERE NOT EXISTS (SELECT 1 FROM complexes c WHERE c.url = p.url)"""

DESIGN_ROWS_CTE = """
design AS (
  SELECT * FROM curated
  WHERE true_monthly_cost IS NOT NULL AND lease_term IS NOT NULL AND beds IS NOT NULL AND baths IS NOT NULL
    AND sq_ft IS NOT NULL AND est_vacancy IS NOT NULL AND days_till_available IS NOT NULL)"""

TRAIN_TEST_MEMBERSHIP_SQL = _with(CURATED_CTES + "," + DESIGN_ROWS_CTE, """
SELECT file_version, line_no, unique_id, day_recorded, u, u < 0.7 AS in_train
FROM (SELECT *, CAST(('0x' || substr(md5(concat_ws('|', '100', unique_id, strftime(day_recorded, '%Y-%m-%d'),
                     CAST(file_version AS VARCHAR), CAST(line_no AS VARCHAR))), 1, 16))::UBIGINT AS DOUBLE)
                / 18446744073709551616.0 AS u
      FROM design)""")

_REPRESENTATIVE_FIRST = ["unique_id", "day_recorded", "file_version", "line_no", "price", "min_price",
                         "true_monthly_cost"]
_REPRESENTATIVE_COLUMNS = ", ".join(_REPRESENTATIVE_FIRST + [
    c.strip() for c in CURATED_COLUMNS_SQL.replace(chr(10), " ").split(",") if c.strip() not in _REPRESENTATIVE_FIRST])

REPRESENTATIVE_ROW_PER_UNIT_SQL = _with(CURATED_CTES, f"""
SELECT {_REPRESENTATIVE_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY min_price, day_recorded NULLS LAST,
                                   url NULLS LAST, file_version NULLS LAST, line_no NULLS LAST,
                                   apartment_name NULLS LAST, city NULLS LAST, address NULLS LAST) AS pick
      FROM curated WHERE min_price IS NOT NULL)
WHERE pick = 1""")

LISTING_TURNOVER_SQL = _with(CURATED_CTES, """
, present AS (SELECT DISTINCT url, day_recorded, unique_id FROM curated
              WHERE url IS NOT NULL AND day_recorded IS NOT NULL AND unique_id IS NOT NULL),
days AS (SELECT url, day_recorded,
                lag(day_recorded) OVER (PARTITION BY url ORDER BY day_recorded) AS prev_day
         FROM (SELECT DISTINCT url, day_recorded FROM present))
SELECT d.url, d.day_recorded, d.prev_day,
       (SELECT count(*) FROM present p WHERE p.url = d.url AND p.day_recorded = d.day_recorded) AS listed,
       CASE WHEN d.prev_day IS NOT NULL THEN (
         SELECT count(*) FROM present p WHERE p.url = d.url AND p.day_recorded = d.day_recorded
           AND NOT EXISTS (SELECT 1 FROM present q WHERE q.url = p.url AND q.day_recorded = d.prev_day
                           AND q.unique_id = p.unique_id)) END AS new_units,
       CASE WHEN d.prev_day IS NOT NULL THEN (
         SELECT count(*) FROM present q WHERE q.url = d.url AND q.day_recorded = d.prev_day
           AND NOT EXISTS (SELECT 1 FROM present p WHERE p.url = q.url AND p.day_recorded = d.day_recorded
                           AND p.unique_id = q.unique_id)) END AS gone_units
FROM days d""".replace("\n, present", ", present", 1))

OFFER_PRICE_EFFECT_SQL = _with(CURATED_CTES, """
SELECT url, count(*) AS listings, count(special_offer) AS with_offer,
       avg(CASE WHEN special_offer IS NOT NULL THEN price END) AS avg_price_with_offer,
       avg(CASE WHEN special_offer IS NULL THEN price END) AS avg_price_without_offer,
       avg(CASE WHEN special_offer IS NOT NULL THEN true_monthly_cost END) AS avg_cost_with_offer,
       avg(CASE WHEN special_offer IS NULL THEN true_monthly_cost END) AS avg_cost_without_offer,
       avg(CASE WHEN special_offer IS NOT NULL THEN price - true_monthly_cost END) AS avg_monthly_saving
FROM curated WHERE url IS NOT NULL AND file_version > 1 GROUP BY url""")

UNIT_OFFER_PASS_THROUGH_SQL = _with(CURATED_CTES, """
SELECT * FROM (
  SELECT unique_id,
         count(special_offer) AS rows_with_offer,
         count(*) FILTER (WHERE special_offer IS NULL) AS rows_without_offer,
         avg(CASE WHEN special_offer IS NOT NULL THEN price END) AS avg_price_with_offer,
         avg(CASE WHEN special_offer IS NULL THEN price END) AS avg_price_without_offer,
         avg(CASE WHEN special_offer IS NOT NULL THEN true_monthly_cost END) AS avg_cost_with_offer,
         avg(CASE WHEN special_offer IS NULL THEN true_monthly_cost END) AS avg_cost_without_offer
  FROM curated WHERE unique_id IS NOT NULL AND file_version > 1 GROUP BY unique_id)
WHERE rows_with_offer > 0 AND rows_without_offer > 0""")

PRICE_CUT_LEAD_TIME_SQL = _with(CURATED_CTES, f"""
, ordered AS (SELECT unique_id, day_recorded, price,
                     lag(price) OVER (PARTITION BY unique_id ORDER BY {OBS_ORDER_SQL}) AS prev_price
              FROM curated)
SELECT unique_id, price_cuts, last_cut_day, last_listed_day,
       CAST(last_listed_day - last_cut_day AS INTEGER) AS days_listed_after_cut
FROM (SELECT unique_id, count(*) FILTER (WHERE price < prev_price) AS price_cuts,
             max(CASE WHEN price < prev_price THEN day_recorded END) AS last_cut_day,
             max(day_recorded) AS last_listed_day
      FROM ordered GROUP BY unique_id)
WHERE price_cuts > 0""".replace("\n, ordered", ", ordered", 1))

UNIT_RELISTING_SQL = _with(CURATED_CTES, f"""
, ranked AS (SELECT url, unique_id, day_recorded, price,
                    row_number() OVER (PARTITION BY url, unique_id, day_recorded ORDER BY {OBS_ORDER_SQL}) AS first_rank,
                    row_number() OVER (PARTITION BY url, unique_id, day_recorded
                                       ORDER BY {OBS_ORDER_SQL.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS last_rank
             FROM curated WHERE url IS NOT NULL AND unique_id IS NOT NULL AND day_recorded IS NOT NULL),
per_day AS (SELECT url, unique_id, day_recorded,
                   max(CASE WHEN first_rank = 1 THEN price END) AS first_price,
                   max(CASE WHEN last_rank = 1 THEN price END) AS last_price
            FROM ranked GROUP BY ALL),
with_prev AS (SELECT *, lag(day_recorded) OVER unit AS prev_day, lag(last_price) OVER unit AS prev_last_price
              FROM per_day WINDOW unit AS (PARTITION BY url, unique_id ORDER BY day_recorded)),
away AS (SELECT *, (SELECT count(DISTINCT d.day_recorded) FROM per_day d
                    WHERE d.url = p.url AND d.day_recorded > p.prev_day AND d.day_recorded < p.day_recorded) AS days_away
         FROM with_prev p WHERE day_recorded - prev_day > 1)
SELECT unique_id, prev_day AS left_after, day_recorded AS back_on, CAST(days_away AS INTEGER) AS days_away,
       prev_last_price AS price_before, first_price AS price_after, url
FROM away WHERE days_away > 0""".replace("\n, ranked", ", ranked", 1))

EXPORT_SORTED_HISTORY_SQL = _with(CURATED_CTES, f"""
SELECT row_number() OVER (ORDER BY {OBS_ORDER_SQL.replace('FIRST', 'LAST')}) AS position, {CURATED_COLUMNS_SQL}
FROM curated""")

COMPLEX_PRICE_DISPERSION_SQL = _with(CURATED_CTES, """
SELECT url, day_recorded, count(*) AS units, min(rate) AS min_rate, max(rate) AS max_rate, avg(rate) AS mean_rate,
       stddev_pop(rate) AS stddev_rate
FROM (SELECT url, day_recorded, unique_id, avg(true_monthly_cost / sq_ft) AS rate FROM curated
      WHERE day_recorded IS NOT NULL AND true_monthly_cost IS NOT NULL AND sq_ft > 0 GROUP BY ALL)
GROUP BY url, day_recorded""")

MATCHED_UNIT_RENT_INDEX_SQL = _with("RECURSIVE " + CURATED_CTES, """
, prices AS (SELECT city, day_recorded, unique_id, avg(price) AS price FROM curated
             WHERE city IS NOT NULL AND day_recorded IS NOT NULL AND price > 0 GROUP BY ALL),
days AS (SELECT city, day_recorded, row_number() OVER (PARTITION BY city ORDER BY day_recorded) AS n
         FROM (SELECT DISTINCT city, day_recorded FROM prices)),
numbered AS (SELECT p.*, n FROM prices p JOIN days USING (city, day_recorded)),
changes AS (
  SELECT d.city, d.day_recorded, d.n, count(b.price) AS matched_units,
         coalesce(sum(a.price) FILTER (WHERE b.price IS NOT NULL) / sum(b.price), 1.0) AS change
  FROM days d JOIN numbered a ON a.city = d.city AND a.n = d.n
  LEFT JOIN numbered b ON b.city = a.city AND b.n = a.n - 1 AND b.unique_id = a.unique_id
                      AND a.price < 10 * b.price AND b.price < 10 * a.price
  GROUP BY ALL),
chain AS (
  SELECT *, CAST(100.0 AS DOUBLE) AS rent_index FROM changes WHERE n = 1
  UNION ALL
  SELECT c.*, p.rent_index * c.change FROM chain p JOIN changes c ON c.city = p.city AND c.n = p.n + 1)
SELECT city, day_recorded, matched_units, change, rent_index FROM chain""".replace("\n, prices", ", prices", 1))

RENT_PREMIUM_BY_NOTICE_SQL = _with(CURATED_CTES, """
SELECT city, CAST(floor(days_till_available / 7.0) AS INTEGER) AS weeks_ahead, count(*) AS listings,
       median(min_price_delta) AS median_premium,
       count(*) FILTER (WHERE min_price_delta = 0) / count(*) AS share_at_lowest
FROM curated WHERE city IS NOT NULL AND days_till_available IS NOT NULL AND min_price_delta IS NOT NULL
GROUP BY 1, 2""")

AMENITY_RENT_EFFECT_SQL = _with(CURATED_CTES, """
, rented AS (SELECT city, beds, amenity, true_monthly_cost AS cost FROM curated
             WHERE city IS NOT NULL AND beds IS NOT NULL AND amenity IS NOT NULL AND true_monthly_cost IS NOT NULL),
totals AS (SELECT city, beds, count(*) AS listings_all, median(cost) AS median_cost_all FROM rented GROUP BY ALL),
words AS (SELECT city, beds, cost, unnest(list_distinct(amenity)) AS word FROM rented)
SELECT city, beds, word, count(*) AS listings_with, any_value(listings_all) AS listings_all,
       median(cost) AS median_cost_with, any_value(median_cost_all) AS median_cost_all
FROM words JOIN totals USING (city, beds) WHERE word IS NOT NULL
GROUP BY city, beds, word""".replace("\n, rented", ", rented", 1))

COLLECTION_GAPS_SQL = _with(UNIFIED_CTE, """
, listed AS (SELECT url, day_recorded, count(*) AS listings FROM unified WHERE day_recorded IS NOT NULL GROUP BY ALL),
spans AS (SELECT url, day_recorded AS before, listings AS listings_before,
                 lead(day_recorded) OVER w AS after, lead(listings) OVER w AS listings_after
          FROM listed WINDOW w AS (PARTITION BY url ORDER BY day_recorded))
SELECT url, min(d.day_recorded) AS first_missed, max(d.day_recorded) AS last_missed, count(*) AS missed_days,
       any_value(listings_before) AS listings_before, any_value(listings_after) AS listings_after
FROM spans JOIN (SELECT DISTINCT day_recorded FROM listed) d ON d.day_recorded > before AND d.day_recorded < after
GROUP BY url, before""".replace("\n, listed", ", listed", 1))

WAITING_PAYOFF_SQL = _with(CURATED_CTES, """
, costs AS (SELECT city, url, unique_id, day_recorded, min(true_monthly_cost) AS cost FROM curated
            WHERE city IS NOT NULL AND true_monthly_cost IS NOT NULL AND day_recorded > DATE '2021-12-31' GROUP BY ALL),
collected AS (SELECT DISTINCT city, url, day_recorded FROM costs),
waited AS (SELECT a.city, CAST(w.d AS INTEGER) AS days_waited, b.cost - a.cost AS change
           FROM costs a CROSS JOIN range(1, 29) w(d)
           JOIN collected c ON c.city = a.city AND c.url = a.url AND c.day_recorded = a.day_recorded + CAST(w.d AS INTEGER)
           LEFT JOIN costs b ON b.city = a.city AND b.url = a.url AND b.unique_id = a.unique_id AND b.day_recorded = c.day_recorded)
SELECT city, days_waited, count(*) AS cases, count(change) AS still_listed, count(change) / count(*) AS share_listed,
       median(change) AS median_change, avg(CASE WHEN change IS NOT NULL THEN CAST(change < 0 AS INTEGER) END) AS share_cheaper
FROM waited GROUP BY ALL""".replace("\n, costs", ", costs", 1))

VACANCY_LEADS_PRICE_SQL = _with(CURATED_CTES, """
, prices AS (SELECT url, unique_id, day_recorded, min(price) AS price FROM curated WHERE price > 0 GROUP BY ALL),
vacancies AS (SELECT url, day_recorded, max(est_vacancy) AS vacancy FROM curated WHERE price > 0 GROUP BY ALL),
pairs AS (SELECT a.url, CAST(w.k AS INTEGER) AS weeks_later, vacancy, b.price / a.price - 1 AS change
          FROM prices a CROSS JOIN range(1, 5) w(k)
          JOIN prices b ON b.url = a.url AND b.unique_id = a.unique_id AND b.day_recorded = a.day_recorded + CAST(7 * w.k AS INTEGER)
          JOIN vacancies v ON v.url = a.url AND v.day_recorded = a.day_recorded
          WHERE vacancy IS NOT NULL AND greatest(a.price, b.price) < 10 * least(a.price, b.price))
SELECT url, weeks_later, count(*) AS pairs, avg(change) AS mean_change,
       CASE WHEN min(vacancy) < max(vacancy) AND min(change) < max(change) THEN corr(vacancy, change) END AS correlation
FROM pairs GROUP BY ALL""".replace("\n, prices", ", prices", 1))

REPAIR_MISREAD_PRICES_SQL = _with(f"{UNIFIED_CTE},{CLEAN_IDS_CTE},{KEPT_CTE},{_dictionary_ctes('kept')}", f"""
, judged AS (
  SELECT k.*, coalesce(d.month_discount, 0.0) AS month_discount, coalesce(d.move_in_discount, 0.0) AS move_in_discount,
         coalesce(k.price >= 10 * median(k.price) OVER (PARTITION BY url, beds), false) AS misread
  FROM kept k LEFT JOIN dictionary d ON k.special_offer = d.special_offer),
repaired AS (
  SELECT * REPLACE (CASE WHEN misread THEN price // 100 ELSE price END AS price), price AS listed_price FROM judged)
SELECT file_version, line_no, unique_id, listed_price AS price, misread, price AS repaired_price,
       CASE WHEN {COST_VALID.replace('price', 'repaired.price')} THEN {TOTAL_EXPR.replace('price', 'repaired.price')} END AS total_cost,
       CASE WHEN {COST_VALID.replace('price', 'repaired.price')} THEN ({TOTAL_EXPR.replace('price', 'repaired.price')}) / CAST(lease_term AS DOUBLE) END AS true_monthly_cost,
       min(repaired.price) OVER (PARTITION BY unique_id) AS min_price,
       repaired.price - min(repaired.price) OVER (PARTITION BY unique_id) AS min_price_delta
FROM repaired""".replace("\n, judged", ", judged", 1))

# Query name -> reference SQL, for the tests.
HISTORY_REFERENCE_SQL = {
    "unify_snapshot_generations": UNIFY_SNAPSHOT_GENERATIONS_SQL,
    "load_complex_catalog": LOAD_COMPLEX_CATALOG_SQL,
    "corrupt_id_rows": CORRUPT_ID_ROWS_SQL,
    "offer_frequency": OFFER_FREQUENCY_SQL,
    "normalize_offer_text": NORMALIZE_OFFER_TEXT_SQL,
    "offer_terms": OFFER_TERMS_SQL,
    "offer_discounts": OFFER_DISCOUNTS_SQL,
    "effective_rent": EFFECTIVE_RENT_SQL,
    "move_in_schedule": MOVE_IN_SCHEDULE_SQL,
    "unit_min_price": UNIT_MIN_PRICE_SQL,
    "listings_without_catalog": LISTINGS_WITHOUT_CATALOG_SQL,
    "duplicate_day_audit": DUPLICATE_DAY_AUDIT_SQL,
    "price_change_history": PRICE_CHANGE_HISTORY_SQL,
    "avg_rent_by_day_beds": AVG_RENT_BY_DAY_BEDS_SQL,
    "rent_trend_report": RENT_TREND_REPORT_SQL,
    "months_covered": MONTHS_COVERED_SQL,
    "trend_prefix": TREND_PREFIX_SQL,
    "history_bounds": HISTORY_BOUNDS_SQL,
    "unit_history": UNIT_HISTORY_SQL,
    "find_deals": FIND_DEALS_SQL,
    "complex_vacancy_series": COMPLEX_VACANCY_SERIES_SQL,
    "vacancy_premium_points": VACANCY_PREMIUM_POINTS_SQL,
    "vacancy_price_correlation": VACANCY_PRICE_CORRELATION_SQL,
    "complex_vacancy_price_correlations": COMPLEX_VACANCY_PRICE_CORRELATIONS_SQL,
    "unit_price_series": UNIT_PRICE_SERIES_SQL,
    "unit_listing_spells": UNIT_LISTING_SPELLS_SQL,
    "daily_price_moves": DAILY_PRICE_MOVES_SQL,
    "offer_prevalence_by_city_day": OFFER_PREVALENCE_BY_CITY_DAY_SQL,
    "best_day_to_sign": BEST_DAY_TO_SIGN_SQL,
    "effective_rent_by_city_month": EFFECTIVE_RENT_BY_CITY_MONTH_SQL,
    "complex_daily_summary": COMPLEX_DAILY_SUMMARY_SQL,
    "unit_id_variants": UNIT_ID_VARIANTS_SQL,
    "weekday_price_index": WEEKDAY_PRICE_INDEX_SQL,
    "listing_turnover": LISTING_TURNOVER_SQL,
    "offer_price_effect": OFFER_PRICE_EFFECT_SQL,
    "unit_offer_pass_through": UNIT_OFFER_PASS_THROUGH_SQL,
    "price_cut_lead_time": PRICE_CUT_LEAD_TIME_SQL,
    "unit_relisting": UNIT_RELISTING_SQL,
    "complex_price_dispersion": COMPLEX_PRICE_DISPERSION_SQL,
    "matched_unit_rent_index": MATCHED_UNIT_RENT_INDEX_SQL,
    "rent_premium_by_notice": RENT_PREMIUM_BY_NOTICE_SQL,
    "amenity_rent_effect": AMENITY_RENT_EFFECT_SQL,
    "collection_gaps": COLLECTION_GAPS_SQL,
    "waiting_payoff": WAITING_PAYOFF_SQL,
    "vacancy_leads_price": VACANCY_LEADS_PRICE_SQL,
    "repair_misread_prices": REPAIR_MISREAD_PRICES_SQL,
}

# Reference SQL of queries defined outside the curation plan, by query name.
OTHER_REFERENCE_SQL = {
    "duplicate_page_fetches": DUPLICATE_PAGE_FETCHES_SQL,
    "pages_outside_catalog": PAGES_OUTSIDE_CATALOG_SQL,
    "train_test_membership": TRAIN_TEST_MEMBERSHIP_SQL,
    "representative_row_per_unit": REPRESENTATIVE_ROW_PER_UNIT_SQL,
}

"""Reference SQL (DuckDB dialect) stating what each query in `queries` returns.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare them with the Spark results.  They restate the rules
independently: dates are years only when they are real `yyyy-MM-dd` days,
means skip null prices, and nothing is deduplicated unless a query says so.
"""

# Calendar day of a text column, null unless it is a real yyyy-MM-dd day.
DATE_OF = (
    "(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
)
# Its calendar year as INTEGER.
YEAR_OF = "CAST(year(" + DATE_OF + ") AS INTEGER)"
YEAR = YEAR_OF.format(col="date")

# Merged bars with their float prices widened to double, in the price table's column order.
WIDENED_MERGED = """
SELECT date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, CAST(adjclose AS DOUBLE) AS adjclose,
       CAST(volume AS INTEGER) AS volume, stockcode
FROM merged_bars
"""

REQUESTED = "SELECT DISTINCT stockcode FROM symbol_requests WHERE stockcode IS NOT NULL"


def yearly_means(rows: str) -> str:
    """Yearly mean adjusted close per symbol over the rows of a subquery."""
    return f"""
SELECT {YEAR} AS year, avg(CAST(adjclose AS DOUBLE)) AS average_adj_close_price, stockcode
FROM ({rows}) AS bars
GROUP BY ALL
"""


YEARLY_MEANS_BY_SYMBOL = yearly_means("SELECT * FROM stock_prices")

YEARLY_MEANS_OF_MERGED = f"""
SELECT {YEAR} AS year, avg(CAST(adjclose AS DOUBLE)) AS average_adj_close_price
FROM merged_bars GROUP BY 1
"""

YEARLY_MEANS_ALL_SYMBOLS = f"""
SELECT {YEAR} AS year, avg(adjclose) AS average_adj_close_price
FROM stock_prices GROUP BY 1
"""

YEARLY_MEANS_OF_QVZ = yearly_means("SELECT * FROM stock_prices WHERE stockcode = 'QVZ'")

REQUESTED_PRICE_ROWS = f"SELECT * FROM stock_prices WHERE stockcode IN ({REQUESTED})"

YEAR_AND_PRICE = f"SELECT {YEAR} AS year, adjclose FROM stock_prices"

MERGED_WIDENED = WIDENED_MERGED

DISTINCT_DATES_WITH_YEAR = f"SELECT date, {YEAR} AS year FROM (SELECT DISTINCT date FROM stock_prices)"

PRICES_AND_MERGED = f"SELECT * FROM stock_prices UNION ALL {WIDENED_MERGED}"

MERGED_ROWS = "SELECT * FROM merged_bars"

PRICE_ROWS = "SELECT * FROM stock_prices"

ROWS_PER_SYMBOL = "SELECT stockcode, count(*) AS rows FROM stock_prices GROUP BY 1"

PRICES_AND_MERGED_TWICE = f"SELECT * FROM stock_prices UNION ALL {WIDENED_MERGED} UNION ALL {WIDENED_MERGED}"

SUMMARIES_PLUS_FRESH_MEANS = f"SELECT * FROM yearly_summaries UNION ALL {YEARLY_MEANS_BY_SYMBOL}"

DISTINCT_SUMMARIES = "SELECT DISTINCT * FROM yearly_summaries"

SUMMARIES_PLUS_REQUESTED_MEANS = (
    f"SELECT * FROM yearly_summaries UNION ALL {yearly_means(REQUESTED_PRICE_ROWS)}"
)

SUMMARIES_WITH_REQUESTED_REFRESHED = f"""
SELECT * FROM yearly_summaries WHERE stockcode NOT IN ({REQUESTED})
UNION ALL {yearly_means(REQUESTED_PRICE_ROWS)}
"""

PRICES_UPSERTED_WITH_MERGED = f"""
SELECT p.* FROM stock_prices p
WHERE NOT EXISTS (SELECT 1 FROM merged_bars m
                  WHERE m.stockcode = p.stockcode AND m.date IS NOT DISTINCT FROM p.date)
UNION ALL SELECT DISTINCT * FROM ({WIDENED_MERGED})
"""

MEANS_OVER_PRICES_AND_MERGED = yearly_means(PRICES_AND_MERGED)

DISTINCT_PRICES = "SELECT DISTINCT * FROM stock_prices"

CONFLICTING_SYMBOL_DAYS = """
SELECT stockcode, date, sum(n) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM stock_prices GROUP BY ALL)
GROUP BY stockcode, date
HAVING count(*) > 1
"""

SHARED_SYMBOL_DAYS = f"""
WITH t AS (SELECT *, count(*) AS n FROM stock_prices WHERE date IS NOT NULL GROUP BY ALL),
     b AS (SELECT *, count(*) AS n FROM ({WIDENED_MERGED}) WHERE date IS NOT NULL GROUP BY ALL),
     keys AS (SELECT stockcode, date FROM t INTERSECT SELECT stockcode, date FROM b),
     tk AS (SELECT stockcode, date, sum(n) AS table_rows, count(*) AS tv FROM t GROUP BY 1, 2),
     bk AS (SELECT stockcode, date, sum(n) AS batch_rows, count(*) AS bv FROM b GROUP BY 1, 2),
     common AS (
        SELECT t.stockcode, t.date, count(*) AS cv FROM t JOIN b
          ON t.stockcode = b.stockcode AND t.date = b.date
         AND t.open IS NOT DISTINCT FROM b.open AND t.high IS NOT DISTINCT FROM b.high
         AND t.low IS NOT DISTINCT FROM b.low AND t.close IS NOT DISTINCT FROM b.close
         AND t.adjclose IS NOT DISTINCT FROM b.adjclose AND t.volume IS NOT DISTINCT FROM b.volume
        GROUP BY 1, 2)
SELECT k.stockcode, k.date, tk.table_rows, bk.batch_rows,
       coalesce(c.cv, 0) = tk.tv AND coalesce(c.cv, 0) = bk.bv AS same
FROM keys k
JOIN tk USING (stockcode, date)
JOIN bk USING (stockcode, date)
LEFT JOIN common c USING (stockcode, date)
"""

QUARANTINED_LINES = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM bar_lines),
     d AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM l WHERE line_no <> 1 AND line <> ''),
     r AS (SELECT file_name, line_no, CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN {YEAR_OF.format(col='f[1]')} IS NULL THEN 'bad_date'
        WHEN NOT (regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              AND regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              AND regexp_full_match(f[5], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              AND regexp_full_match(f[6], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) THEN 'bad_price'
        WHEN NOT regexp_full_match(f[7], '[+-]?[0-9]+') OR TRY_CAST(f[7] AS INTEGER) IS NULL THEN 'bad_volume'
        END AS reason FROM d)
SELECT file_name, line_no,
       regexp_replace(regexp_extract(file_name, '[^/]*$'), '\\.csv$', '') AS stockcode, reason
FROM r WHERE reason IS NOT NULL
"""

CURRENT_BARS = """
SELECT stockcode, date, open, high, low, close, adjclose, volume, received_at, update_id
FROM bar_updates
QUALIFY row_number() OVER (PARTITION BY stockcode, date ORDER BY received_at DESC, update_id DESC) = 1
"""

LATE_UPDATES = f"""
SELECT DISTINCT update_id, stockcode, date, received_at,
       CAST(date_diff('day', {DATE_OF.format(col='date')}, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER)
         AS days_late
FROM bar_updates
WHERE days_late >= 1
"""

DISTINCT_UPDATES = """
SELECT DISTINCT stockcode, date, open, high, low, close, adjclose, volume, received_at, update_id FROM bar_updates
"""

PRICES_WITH_FEED_APPLIED = f"""
WITH cur AS ({CURRENT_BARS})
SELECT p.* FROM stock_prices p
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.stockcode = p.stockcode AND cur.date = p.date)
UNION ALL
SELECT date, CAST(open AS DOUBLE), CAST(high AS DOUBLE), CAST(low AS DOUBLE), CAST(close AS DOUBLE),
       CAST(adjclose AS DOUBLE), TRY_CAST(volume AS INTEGER), stockcode
FROM cur
"""

MEANS_OF_CURRENT_BARS = yearly_means(CURRENT_BARS)

MEANS_OF_MERGED_BY_SYMBOL = yearly_means("SELECT * FROM merged_bars")

MONTHLY_MEANS_BY_SYMBOL = f"""
SELECT {YEAR} AS year, CAST(month({DATE_OF.format(col="date")}) AS INTEGER) AS month, avg(adjclose) AS average_adj_close_price, stockcode
FROM stock_prices GROUP BY ALL
"""

DAYS_HELD_BY_SYMBOL = f"""
WITH days AS (SELECT DISTINCT stockcode, {DATE_OF.format(col="date")} AS day FROM stock_prices),
held AS (SELECT stockcode, min(day) AS a, max(day) AS b, count(day) AS bars, count(*) FILTER (isodow(day) < 6) AS w FROM days GROUP BY 1)
SELECT stockcode, CAST(a AS VARCHAR) AS first_day, CAST(b AS VARCHAR) AS last_day, bars,
       CASE WHEN a IS NULL THEN 0
            ELSE CAST(len(list_filter(range(a, b + INTERVAL 1 DAY, INTERVAL 1 DAY), lambda d: isodow(d) < 6)) AS BIGINT) - w END AS missing_weekdays
FROM held
"""

DAY = DATE_OF.format(col="date")

WEEKLY_BARS = f"""
WITH d AS (SELECT stockcode, {DAY} AS day, max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close,
                  max(adjclose) AS adjclose, max(volume) AS volume FROM stock_prices WHERE {DAY} IS NOT NULL GROUP BY 1, 2)
SELECT CAST(CAST(date_trunc('week', day) AS DATE) AS VARCHAR) AS date, first(open ORDER BY day) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY day) FILTER (close IS NOT NULL) AS close,
       last(adjclose ORDER BY day) FILTER (adjclose IS NOT NULL) AS adjclose, CAST(sum(volume) AS BIGINT) AS volume, stockcode
FROM d GROUP BY ALL
"""

YEARLY_PERFORMANCE = f"""
WITH d AS (SELECT stockcode, {DAY} AS day, max(adjclose) AS p FROM stock_prices WHERE {DAY} IS NOT NULL AND adjclose > 0 GROUP BY 1, 2),
m AS (SELECT *, CAST(year(day) AS INTEGER) AS year, lag(p) OVER (PARTITION BY stockcode ORDER BY day) AS b,
             max(p) OVER (PARTITION BY stockcode, year(day) ORDER BY day) AS top FROM d)
SELECT stockcode, year, count(*) AS days, last(p ORDER BY day) / coalesce(first(b ORDER BY day), first(p ORDER BY day)) - 1 AS total_return,
       stddev_samp(p / b - 1) AS volatility, max((top - p) / top) AS max_drawdown
FROM m GROUP BY 1, 2
"""

MOVING_AVERAGES = f"""
WITH d AS (SELECT stockcode, {DAY} AS day, max(adjclose) AS p FROM stock_prices WHERE {DAY} IS NOT NULL AND adjclose > 0 AND isfinite(adjclose) GROUP BY 1, 2),
a AS (SELECT *, CASE WHEN count(*) OVER s = 50 THEN avg(p) OVER s END AS a50, CASE WHEN count(*) OVER l = 200 THEN avg(p) OVER l END AS a200
      FROM d WINDOW s AS (PARTITION BY stockcode ORDER BY day ROWS 49 PRECEDING), l AS (PARTITION BY stockcode ORDER BY day ROWS 199 PRECEDING)),
b AS (SELECT *, a50 - a200 > a200 * 1e-6 AS above FROM a), c AS (SELECT *, lag(above) OVER (PARTITION BY stockcode ORDER BY day) AS was FROM b)
SELECT stockcode, strftime(day, '%Y-%m-%d') AS date, p AS price, a50 AS average_50, a200 AS average_200,
       CASE WHEN above AND NOT was THEN 'up' WHEN NOT above AND was THEN 'down' END AS signal FROM c
"""

RETURN_CORRELATIONS = f"""
WITH d AS (SELECT stockcode, {DAY} AS day, max(adjclose) AS p FROM stock_prices WHERE {DAY} IS NOT NULL AND adjclose > 0 AND isfinite(adjclose) GROUP BY 1, 2),
r AS (SELECT stockcode, day, p / lag(p) OVER (PARTITION BY stockcode ORDER BY day) - 1 AS r FROM d),
k AS (SELECT * FROM r WHERE r IS NOT NULL)
SELECT a.stockcode AS stockcode_a, b.stockcode AS stockcode_b, count(*) AS days,
       CASE WHEN least(stddev_pop(a.r), stddev_pop(b.r)) >= 1e-6 THEN corr(a.r, b.r) END AS correlation
FROM k a JOIN k b ON a.day = b.day AND a.stockcode < b.stockcode GROUP BY 1, 2 HAVING count(*) >= 20
"""

PASSING_LINES = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM bar_lines),
     g AS (SELECT file_name, string_split(line, ',') AS f FROM l
           WHERE line_no <> 1 AND line <> '' AND (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM ({QUARANTINED_LINES})))
SELECT f[1] AS date, TRY_CAST(f[2] AS FLOAT) AS open, TRY_CAST(f[3] AS FLOAT) AS high, TRY_CAST(f[4] AS FLOAT) AS low,
       TRY_CAST(f[5] AS FLOAT) AS close, TRY_CAST(f[6] AS FLOAT) AS adjclose, CAST(f[7] AS INTEGER) AS volume,
       regexp_replace(regexp_extract(file_name, '[^/]*$'), '\\.csv$', '') AS stockcode
FROM g
"""

SUMMARY_PROBLEMS = f"""
WITH p AS ({YEARLY_MEANS_BY_SYMBOL}), s AS ({SUMMARIES_PLUS_REQUESTED_MEANS}),
keys AS (SELECT stockcode, year FROM p UNION SELECT stockcode, year FROM s),
j AS (SELECT k.stockcode, k.year, p.stockcode IS NOT NULL AS priced, p.average_adj_close_price AS m, count(s.stockcode) AS n,
             coalesce(bool_or(s.stockcode IS NOT NULL AND ((s.average_adj_close_price IS NULL) <> (p.average_adj_close_price IS NULL)
                      OR abs(s.average_adj_close_price - p.average_adj_close_price) > 1e-6 * abs(p.average_adj_close_price))), false) AS stale
      FROM keys k LEFT JOIN p ON p.stockcode = k.stockcode AND p.year IS NOT DISTINCT FROM k.year
                  LEFT JOIN s ON s.stockcode = k.stockcode AND s.year IS NOT DISTINCT FROM k.year GROUP BY ALL)
SELECT stockcode, year, CASE WHEN n = 0 THEN 'missing' WHEN NOT priced THEN 'orphan' WHEN stale THEN 'stale' WHEN n > 1 THEN 'repeated' END AS problem,
       n AS summary_rows, m AS average_adj_close_price
FROM j WHERE problem IS NOT NULL
"""

BAR_CHANGES = """
WITH u AS (SELECT DISTINCT stockcode, date, update_id, received_at, CAST(close AS DOUBLE) AS close FROM bar_updates)
SELECT stockcode, date, count(*) - 1 AS revisions,
       last(close ORDER BY received_at, update_id) FILTER (close IS NOT NULL) - first(close ORDER BY received_at, update_id) FILTER (close IS NOT NULL) AS close_change
FROM u GROUP BY 1, 2
"""


HALF_HOUR_BARS = """
WITH once AS (SELECT DISTINCT update_id, stockcode, date, close, received_at FROM bar_updates)
SELECT stockcode, time_bucket(INTERVAL '30 minutes', received_at) AS bar_start,
       arg_min(close, (received_at, update_id)) AS open, max(close) AS high, min(close) AS low,
       arg_max(close, (received_at, update_id)) AS close, count(*) AS updates
FROM once WHERE close IS NOT NULL AND date = strftime(received_at, '%Y-%m-%d')
GROUP BY ALL
"""

STATES_OF_FEED_BARS = """
WITH states AS (
  SELECT stockcode, date, received_at, arg_max(row(open, high, low, close, adjclose, volume), update_id) AS s
  FROM bar_updates GROUP BY ALL
), marked AS (
  SELECT *, lag(s) OVER w IS DISTINCT FROM s OR row_number() OVER w = 1 AS new
  FROM states WINDOW w AS (PARTITION BY stockcode, date ORDER BY received_at)
)
SELECT stockcode, date, s[1], s[2], s[3], s[4], s[5], s[6], received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY stockcode, date ORDER BY received_at) AS valid_to
FROM marked WHERE new
"""

UPDATES_WITH_CLOSE_BEFORE = """
WITH stored AS (
  SELECT stockcode, strptime(date, '%Y-%m-%d')::DATE AS day, max(close) AS close FROM stock_prices
  WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL AND close > 0 AND isfinite(close) GROUP BY ALL
), once AS (SELECT DISTINCT update_id, stockcode, date, close::DOUBLE AS close FROM bar_updates)
SELECT u.update_id, u.stockcode, u.date, u.close, s.day::VARCHAR, s.close, u.close / s.close - 1
FROM once u ASOF LEFT JOIN stored s ON u.stockcode = s.stockcode AND try_strptime(u.date, '%Y-%m-%d')::DATE > s.day
"""

MEANS_OF_PRICES_AND_FEED = yearly_means(PRICES_WITH_FEED_APPLIED)

# The last passing line of each symbol and date, by folder, file and line.
LAST_PASSING_LINES = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM bar_lines),
     g AS (SELECT *, string_split(line, ',') AS f, regexp_replace(regexp_extract(file_name, '[^/]*$'), '\\.csv$', '') AS stockcode FROM l
           WHERE line_no <> 1 AND line <> '' AND (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM ({QUARANTINED_LINES})))
SELECT f[1] AS date, CAST(TRY_CAST(f[2] AS FLOAT) AS DOUBLE) AS open, CAST(TRY_CAST(f[3] AS FLOAT) AS DOUBLE) AS high,
       CAST(TRY_CAST(f[4] AS FLOAT) AS DOUBLE) AS low, CAST(TRY_CAST(f[5] AS FLOAT) AS DOUBLE) AS close,
       CAST(TRY_CAST(f[6] AS FLOAT) AS DOUBLE) AS adjclose, CAST(f[7] AS INTEGER) AS volume, stockcode
FROM g QUALIFY row_number() OVER (PARTITION BY stockcode, f[1] ORDER BY regexp_replace(file_name, '/?[^/]*$', '') DESC, file_name DESC, line_no DESC) = 1
"""

PRICES_CORRECTED_BY_LINES = f"""
WITH n AS ({LAST_PASSING_LINES})
SELECT p.* FROM stock_prices p WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.stockcode = p.stockcode AND n.date = p.date)
UNION ALL SELECT * FROM n
"""

QUOTES_KNOWN_AT_REQUEST = f"""
WITH q AS (SELECT DISTINCT request_id, requested_at, stockcode FROM symbol_requests),
k AS (SELECT stockcode, received_at AS at, {DAY} AS day, 1 AS feed, received_at, update_id, CAST(close AS DOUBLE) AS close FROM bar_updates
      UNION ALL SELECT stockcode, CAST({DAY} + 1 AS TIMESTAMP), {DAY}, 0, NULL, NULL, CAST(close AS DOUBLE) FROM stock_prices)
SELECT q.request_id, q.requested_at, q.stockcode, strftime(k.day, '%Y-%m-%d') AS date, k.close
FROM q LEFT JOIN k ON k.stockcode = q.stockcode AND k.at <= q.requested_at AND k.day IS NOT NULL AND k.close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q.request_id, q.requested_at, q.stockcode
        ORDER BY k.day DESC NULLS LAST, k.feed DESC, k.received_at DESC, k.update_id DESC, k.close DESC) = 1
"""

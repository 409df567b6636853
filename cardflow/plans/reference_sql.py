"""Reference SQL for the stored-table reports and lookups, in DuckDB's dialect.

Each constant states, independently of the Spark plan, what one report
returns over the table views ``txn_stored`` (and the other feed tables).
The test suite runs them in DuckDB and compares with the Spark jobs.
DuckDB's ``dayofweek`` starts at 0 and its date parts are BIGINT, hence the
``+ 1`` and casts.
"""

HOURLY_VOLUME = """
SELECT date_trunc('hour', date) AS bucket_start, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum, count(*) FILTER (WHERE amount < 0) AS refund_count
FROM txn_stored GROUP BY 1
"""

DAILY_MERCHANT_TOTALS = """
SELECT merchant_id, CAST(date AS DATE) AS day, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum, count(DISTINCT card_id) AS distinct_cards
FROM txn_stored GROUP BY 1, 2
"""

DAILY_CLIENT_SPEND = """
SELECT client_id, CAST(date AS DATE) AS day, count(*) AS txn_count,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(20,2)) AS spend,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(20,2)) AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) + coalesce(sum(amount) FILTER (WHERE amount < 0), 0)
            AS DECIMAL(20,2)) AS net
FROM txn_stored WHERE client_id IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_CHIP_SHARE = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS txn_count,
       count(*) FILTER (WHERE use_chip) AS chip_count, count(*) FILTER (WHERE use_chip IS NULL) AS unknown_count,
       CASE WHEN count(*) - count(*) FILTER (WHERE use_chip IS NULL) > 0
            THEN count(*) FILTER (WHERE use_chip) / (count(*) - count(*) FILTER (WHERE use_chip IS NULL)) END
            AS chip_share
FROM txn_stored GROUP BY 1
"""

HOUR_WEEKDAY_HEATMAP = """
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(hour(date) AS INTEGER) AS hour_of_day,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM txn_stored GROUP BY 1, 2
"""

STATE_SPEND_SUMMARY = """
SELECT merchant_state, CAST(year(date) AS INTEGER) AS year, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum, count(DISTINCT merchant_id) AS merchants
FROM txn_stored GROUP BY 1, 2
"""

TOP_MERCHANTS_BY_AMOUNT = """
SELECT CAST(row_number() OVER (ORDER BY amount_sum DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, amount_sum, txn_count
FROM (SELECT merchant_id, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum, count(*) AS txn_count
      FROM txn_stored WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING sum(amount) IS NOT NULL)
QUALIFY rank <= 20
"""

TOP_CLIENTS_PER_MONTH = """
SELECT month_start, CAST(row_number() OVER (PARTITION BY month_start ORDER BY spend DESC, client_id) AS INTEGER) AS rank,
       client_id, spend
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, client_id,
             CAST(sum(amount) AS DECIMAL(20,2)) AS spend
      FROM txn_stored WHERE client_id IS NOT NULL GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL)
QUALIFY rank <= 10
"""

REFUND_SUMMARY_BY_MERCHANT = """
SELECT merchant_id, count(*) FILTER (WHERE amount < 0) AS refund_count,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(20,2)) AS refund_total,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(20,2)) AS sales_total,
       CASE WHEN coalesce(sum(amount) FILTER (WHERE amount > 0), 0) <> 0
            THEN -CAST(sum(amount) FILTER (WHERE amount < 0) AS DOUBLE)
                 / CAST(sum(amount) FILTER (WHERE amount > 0) AS DOUBLE) END AS refund_ratio
FROM txn_stored WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE amount < 0) > 0
"""

MERCHANT_AMOUNT_STATS = """
SELECT merchant_id, count(amount) AS n, min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS mean_amount,
       CASE WHEN count(amount) > 1 THEN stddev_samp(CAST(amount AS DOUBLE)) END AS stddev_amount
FROM txn_stored WHERE merchant_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1
"""

CLIENT_RUNNING_BALANCE = """
SELECT id, client_id, date, amount,
       CAST(coalesce(sum(amount) OVER (PARTITION BY client_id ORDER BY date, id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(20,2))
            AS running_total
FROM txn_stored WHERE client_id IS NOT NULL
"""

CARD_INTER_ARRIVAL = """
SELECT id, card_id, date, lag(id) OVER w AS prev_id, lag(date) OVER w AS prev_date,
       CAST(epoch(date) - epoch(lag(date) OVER w) AS BIGINT) AS gap_seconds
FROM txn_stored WHERE card_id IS NOT NULL
WINDOW w AS (PARTITION BY card_id ORDER BY date, id)
"""

DISTINCT_CARDS_PER_CLIENT = """
SELECT client_id, count(DISTINCT card_id) AS cards, count(*) AS txn_count, min(date) AS first_date,
       max(date) AS last_date
FROM txn_stored WHERE client_id IS NOT NULL GROUP BY 1
"""

ONLINE_SHARE_BY_MONTH = """
WITH t AS (SELECT *, coalesce(upper(trim(merchant_city, ' \t\n\r\x0b\x0c')) = 'ONLINE', false) AS online
           FROM txn_stored)
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS txn_count,
       count(*) FILTER (WHERE online) AS online_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum,
       CAST(sum(amount) FILTER (WHERE online) AS DECIMAL(20,2)) AS online_amount,
       count(*) FILTER (WHERE online) / count(*) AS online_share
FROM t GROUP BY 1
"""

LOAD_BATCH_SUMMARY = """
SELECT processing_timestamp, count(*) AS rows, min(date) AS min_date, max(date) AS max_date,
       CAST(floor((epoch_us(processing_timestamp) - epoch_us(min(date))) / 86400000000) AS BIGINT) AS max_lag_days
FROM txn_stored GROUP BY 1
"""

CLIENT_SPEND_OUTLIERS = """
WITH s AS (SELECT client_id, avg(CAST(amount AS DOUBLE)) AS client_mean,
                  stddev_samp(CAST(amount AS DOUBLE)) AS client_stddev
           FROM txn_stored WHERE client_id IS NOT NULL AND amount IS NOT NULL
           GROUP BY 1 HAVING count(amount) >= 10)
SELECT t.id, t.client_id, t.date, t.amount, s.client_mean, s.client_stddev
FROM txn_stored t JOIN s USING (client_id)
WHERE s.client_stddev > 0 AND CAST(t.amount AS DOUBLE) > s.client_mean + 3 * s.client_stddev
"""

CARD_SHARED_ACROSS_CLIENTS = """
SELECT card_id, list_sort(list(DISTINCT client_id) FILTER (WHERE client_id IS NOT NULL)) AS clients,
       count(*) AS txn_count
FROM txn_stored WHERE card_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT client_id) >= 2
"""

CALENDAR_ROLLUP = """
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END
           AS level, year, month, day, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             CAST(day(date) AS INTEGER) AS day, amount FROM txn_stored)
GROUP BY ROLLUP (year, month, day)
"""

MERCHANT_ACTIVITY_SPAN = """
SELECT merchant_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT CAST(date AS DATE)) AS active_days,
       count(DISTINCT client_id) AS clients, count(*) AS txn_count
FROM txn_stored WHERE merchant_id IS NOT NULL GROUP BY 1
"""

TIME_CHUNK_SUMMARY = """
SELECT CAST(DATE '1970-01-01' + CAST(floor((CAST(date AS DATE) - DATE '1970-01-01') / 7) * 7 AS INTEGER) AS DATE)
           AS chunk_start,
       count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum, min(date) AS min_date, max(date) AS max_date
FROM txn_stored GROUP BY 1
"""

LOOKUP_BY_ID = "SELECT * FROM txn_stored WHERE id IN (3, 8, 3000004, 2147483647)"

LOOKUP_BY_CLIENT = "SELECT * FROM txn_stored WHERE client_id IN ('4401')"

LOOKUP_BY_MERCHANT = "SELECT * FROM txn_stored WHERE merchant_id IN ('27092')"

TIME_RANGE_SCAN = """
SELECT * FROM txn_stored WHERE date >= TIMESTAMP '2022-03-01 00:00:00' AND date < TIMESTAMP '2022-04-01 00:00:00'
"""

MERCHANT_ACTIVITY_IN_RANGE = """
SELECT * FROM txn_stored WHERE merchant_id IN ('27092')
  AND date >= TIMESTAMP '2023-06-01 00:00:00' AND date < TIMESTAMP '2023-07-01 00:00:00'
"""

LATEST_TRANSACTIONS = """
SELECT *, CAST(row_number() OVER (ORDER BY date DESC, id DESC) AS INTEGER) AS rank
FROM txn_stored QUALIFY rank <= 100
"""

CLIENT_LATEST_TRANSACTIONS = """
SELECT *, CAST(row_number() OVER (PARTITION BY client_id ORDER BY date DESC, id DESC) AS INTEGER) AS rank
FROM txn_stored WHERE client_id IS NOT NULL QUALIFY rank <= 5
"""

PARSE_USE_CHIP = """
SELECT use_chip AS raw,
       NOT coalesce(lower(use_chip) = 'false' OR TRY_CAST(trim(use_chip) AS DOUBLE) = 0, false) AS flag,
       count(*) AS rows
FROM txn_csv_rows GROUP BY 1
"""

MESSAGE_PARTITION_COUNTS = """
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps
FROM txn_messages GROUP BY 1
"""

BY_QUERY = {
    "hourly_volume": HOURLY_VOLUME,
    "daily_merchant_totals": DAILY_MERCHANT_TOTALS,
    "daily_client_spend": DAILY_CLIENT_SPEND,
    "monthly_chip_share": MONTHLY_CHIP_SHARE,
    "hour_weekday_heatmap": HOUR_WEEKDAY_HEATMAP,
    "state_spend_summary": STATE_SPEND_SUMMARY,
    "top_merchants_by_amount": TOP_MERCHANTS_BY_AMOUNT,
    "top_clients_per_month": TOP_CLIENTS_PER_MONTH,
    "refund_summary_by_merchant": REFUND_SUMMARY_BY_MERCHANT,
    "merchant_amount_stats": MERCHANT_AMOUNT_STATS,
    "client_running_balance": CLIENT_RUNNING_BALANCE,
    "card_inter_arrival": CARD_INTER_ARRIVAL,
    "distinct_cards_per_client": DISTINCT_CARDS_PER_CLIENT,
    "online_share_by_month": ONLINE_SHARE_BY_MONTH,
    "load_batch_summary": LOAD_BATCH_SUMMARY,
    "client_spend_outliers": CLIENT_SPEND_OUTLIERS,
    "card_shared_across_clients": CARD_SHARED_ACROSS_CLIENTS,
    "calendar_rollup": CALENDAR_ROLLUP,
    "merchant_activity_span": MERCHANT_ACTIVITY_SPAN,
    "time_chunk_summary": TIME_CHUNK_SUMMARY,
    "lookup_by_id": LOOKUP_BY_ID,
    "lookup_by_client": LOOKUP_BY_CLIENT,
    "lookup_by_merchant": LOOKUP_BY_MERCHANT,
    "time_range_scan": TIME_RANGE_SCAN,
    "merchant_activity_in_range": MERCHANT_ACTIVITY_IN_RANGE,
    "latest_transactions": LATEST_TRANSACTIONS,
    "client_latest_transactions": CLIENT_LATEST_TRANSACTIONS,
    "parse_use_chip": PARSE_USE_CHIP,
}

MESSAGE_REPEATED_PAYLOADS = """
SELECT m."partition", count(*) FILTER (WHERE m."offset" > f.first_offset) AS duplicate_payloads
FROM txn_messages m
LEFT JOIN (SELECT value, min("offset") AS first_offset FROM txn_messages WHERE value IS NOT NULL GROUP BY 1) f
  ON m.value = f.value
GROUP BY 1
"""

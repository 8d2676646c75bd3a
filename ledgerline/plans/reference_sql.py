"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a self-contained query over the input tables registered as
views under their own names (``txn_messages``, ``bronze_txn``,
``bronze_txn_evolved``, ``bronze_txn_revised``, ``txn_cancellations``,
``merchants``, ``profile_history``). The tests run
them in DuckDB and compare the Spark jobs with them. They restate the rules
row by row with plain windows and joins; they are checks, not the scalable
implementation.

Jobs whose output depends on the run (ingestion time, file layout, sketch
estimates) have no constant here and are tested by properties instead.
"""

from __future__ import annotations

# Accepted event-time text, as in ledgerline.functions.timefmt.
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?"

_EVENT_TS = f"""CASE WHEN regexp_full_match("timestamp", '{_ISO}')
      THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN "timestamp"
                         ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END"""

_UTC_DATE = "CAST(timezone('UTC', {ts}) AS DATE)"


def _clean_ctes(source: str = "bronze_txn") -> str:
    """CTEs flagged (all rows with rule flags), clean (one row per id)."""
    return f"""
flagged AS (
  SELECT *,
    {_EVENT_TS} AS event_ts,
    transaction_id IS NULL AS missing_transaction_id,
    account_id IS NULL AS missing_account_id,
    (amount IS NULL OR NOT isfinite(amount) OR amount <= 0) AS bad_amount
  FROM {source}
),
flagged2 AS (
  SELECT *, event_ts IS NULL AS bad_timestamp,
    NOT (missing_transaction_id OR missing_account_id OR bad_amount OR event_ts IS NULL) AS is_valid
  FROM flagged
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY ingestion_timestamp DESC NULLS LAST, kafka_timestamp DESC NULLS LAST) AS rn
  FROM flagged2 WHERE is_valid
),
clean AS (
  SELECT transaction_id, account_id, transaction_type, amount, merchant, category, event_ts,
    {_UTC_DATE.format(ts='event_ts')} AS event_date,
    location['lat'] AS lat, location['lon'] AS lon, device_id, is_fraud,
    kafka_timestamp, ingestion_timestamp,
    CAST(hour(timezone('UTC', event_ts)) AS INTEGER) AS hour_of_day,
    CAST(dayofweek(timezone('UTC', event_ts)) + 1 AS INTEGER) AS day_of_week
  FROM ranked WHERE rn = 1
)"""


_HAVERSINE = """2 * 6371.0088 * asin(least(1.0, sqrt(
      pow(sin(radians(lat - prev_lat) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))))"""

_FEATURE_CTES = f"""
seq AS (
  SELECT *,
    lag(us) OVER w AS prev_us, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
    count(*) OVER (PARTITION BY account_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS tx_count_24h,
    count(amount) OVER wp AS prior_count, avg(amount) OVER wp AS prior_mean, stddev_samp(amount) OVER wp AS prior_stddev
  FROM (SELECT *, epoch_us(event_ts) AS us FROM clean)
  WINDOW w AS (PARTITION BY account_id ORDER BY us, transaction_id),
         wp AS (PARTITION BY account_id ORDER BY us, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
feat AS (
  SELECT *,
    (us - prev_us) / 1e6 AS seconds_since_previous,
    CASE WHEN prev_lat IS NULL OR prev_lon IS NULL OR lat IS NULL OR lon IS NULL THEN NULL ELSE {_HAVERSINE} END AS distance_km,
    COALESCE(prior_count >= 5 AND prior_stddev > 0 AND amount > prior_mean + 3 * prior_stddev, false) AS is_amount_outlier
  FROM seq
),
feat2 AS (
  SELECT *, COALESCE(distance_km > 500 AND (us - prev_us) < 1800000000, false) AS is_impossible_travel FROM feat
),
dim AS (SELECT DISTINCT merchant, merchant_category FROM merchants WHERE merchant IS NOT NULL),
hist AS (SELECT account_id, avg(amount) AS account_avg_amount, median(amount) AS account_median_amount FROM clean GROUP BY account_id),
silver AS (
  SELECT f.transaction_id, f.account_id, f.transaction_type, f.amount, f.merchant, f.category, f.event_ts, f.event_date,
    f.lat, f.lon, f.device_id, f.is_fraud, f.kafka_timestamp, f.ingestion_timestamp, f.hour_of_day, f.day_of_week,
    f.seconds_since_previous, CAST(f.tx_count_24h AS BIGINT) AS tx_count_24h, d.merchant_category,
    h.account_avg_amount, h.account_median_amount, f.is_amount_outlier, f.distance_km, f.is_impossible_travel,
    f.is_amount_outlier OR f.is_impossible_travel AS is_suspicious
  FROM feat2 f LEFT JOIN dim d ON f.merchant = d.merchant JOIN hist h ON f.account_id = h.account_id
)"""

_SILVER_WITH = "WITH " + _clean_ctes() + "," + _FEATURE_CTES

_MONEY_SUM = "CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2))"

# ---------------------------------------------------------------- topic

_PARSED_CTES = """
msg AS (
  SELECT "partition", "offset", "timestamp" AS kafka_timestamp,
    CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text,
    CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw_value
  FROM txn_messages
),
j AS (
  SELECT *,
    -- a bare NaN amount is valid for the parser; DuckDB's JSON does not accept
    -- it, and NaN fails every later amount rule just like null does
    regexp_replace(raw_value, '(:\\s*)NaN(\\s*[,}])', '\\1null\\2', 'g') AS v
  FROM msg
),
j1 AS (SELECT *, CASE WHEN raw_value <> '' AND json_valid(v) THEN v END AS vj FROM j),
j2 AS (
  SELECT *, COALESCE(json_type(vj) = 'OBJECT', false) AS is_obj, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS vv FROM j1
),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(vv, '$.transaction_id') END AS t_tid,
    CASE WHEN is_obj THEN json_type(vv, '$.account_id') END AS t_aid,
    CASE WHEN is_obj THEN json_type(vv, '$.transaction_type') END AS t_type,
    CASE WHEN is_obj THEN json_type(vv, '$.amount') END AS t_amount,
    CASE WHEN is_obj THEN json_type(vv, '$.merchant') END AS t_merchant,
    CASE WHEN is_obj THEN json_type(vv, '$.category') END AS t_category,
    CASE WHEN is_obj THEN json_type(vv, '$.timestamp') END AS t_ts,
    CASE WHEN is_obj THEN json_type(vv, '$.location') END AS t_loc,
    CASE WHEN is_obj AND json_type(vv, '$.location') = 'OBJECT' THEN json_type(vv, '$.location.lat') END AS t_lat,
    CASE WHEN is_obj AND json_type(vv, '$.location') = 'OBJECT' THEN json_type(vv, '$.location.lon') END AS t_lon,
    CASE WHEN is_obj THEN json_type(vv, '$.device_id') END AS t_dev,
    CASE WHEN is_obj THEN json_type(vv, '$.is_fraud') END AS t_fraud
  FROM j2
),
parsed AS (
  SELECT "partition", "offset", key_text, raw_value, kafka_timestamp,
    CASE WHEN t_tid = 'VARCHAR' THEN json_extract_string(vv, '$.transaction_id') END AS transaction_id,
    CASE WHEN t_aid = 'VARCHAR' THEN json_extract_string(vv, '$.account_id') END AS account_id,
    CASE WHEN t_type = 'VARCHAR' THEN json_extract_string(vv, '$.transaction_type') END AS transaction_type,
    CASE WHEN t_amount IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(vv, '$.amount') AS DOUBLE)
         WHEN is_obj AND regexp_matches(raw_value, '"amount"\\s*:\\s*NaN\\s*[,}]') THEN CAST('NaN' AS DOUBLE) END AS amount,
    CASE WHEN t_merchant = 'VARCHAR' THEN json_extract_string(vv, '$.merchant') END AS merchant,
    CASE WHEN t_category = 'VARCHAR' THEN json_extract_string(vv, '$.category') END AS category,
    CASE WHEN t_ts = 'VARCHAR' THEN json_extract_string(vv, '$.timestamp') END AS "timestamp",
    CASE WHEN t_loc = 'OBJECT'
          AND COALESCE(t_lat, 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')
          AND COALESCE(t_lon, 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')
         THEN CAST(json_extract(vv, '$.location.lat') AS DOUBLE) END AS lat,
    CASE WHEN t_loc = 'OBJECT'
          AND COALESCE(t_lat, 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')
          AND COALESCE(t_lon, 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')
         THEN CAST(json_extract(vv, '$.location.lon') AS DOUBLE) END AS lon,
    CASE WHEN t_loc = 'OBJECT'
          AND COALESCE(t_lat, 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')
          AND COALESCE(t_lon, 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')
         THEN CAST(json_extract(vv, '$.location') AS MAP(VARCHAR, DOUBLE)) END AS location,
    CASE WHEN t_dev = 'VARCHAR' THEN json_extract_string(vv, '$.device_id') END AS device_id,
    CASE WHEN t_fraud = 'BOOLEAN' THEN CAST(json_extract(vv, '$.is_fraud') AS BOOLEAN) END AS is_fraud,
    CASE WHEN raw_value IS NULL OR raw_value = '' THEN false
         WHEN NOT is_obj THEN true
         ELSE (COALESCE(t_tid, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (COALESCE(t_aid, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (COALESCE(t_type, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (COALESCE(t_amount, 'NULL') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'))
           OR (COALESCE(t_merchant, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (COALESCE(t_category, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (COALESCE(t_ts, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (COALESCE(t_loc, 'NULL') NOT IN ('OBJECT', 'NULL'))
           OR (t_loc = 'OBJECT' AND (COALESCE(t_lat, 'NULL') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')
                                  OR COALESCE(t_lon, 'NULL') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')))
           OR (COALESCE(t_dev, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (COALESCE(t_fraud, 'NULL') NOT IN ('BOOLEAN', 'NULL'))
    END AS is_corrupt,
    is_obj
  FROM typed
)"""

MESSAGE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS message_count FROM txn_messages"

PREVIEW_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp" AS kafka_timestamp,
  CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text,
  CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw_value
FROM txn_messages ORDER BY "partition", "offset" LIMIT 20"""

PARSE_MESSAGES_SQL = (
    "WITH "
    + _PARSED_CTES
    + """
SELECT "partition", "offset", key_text, raw_value, transaction_id, account_id, transaction_type, amount, merchant,
  category, "timestamp", location, device_id, is_fraud, kafka_timestamp, is_corrupt
FROM parsed"""
)

CORRUPT_MESSAGES_SQL = (
    "WITH "
    + _PARSED_CTES
    + """
SELECT "partition", "offset", key_text, raw_value, kafka_timestamp,
  CASE WHEN raw_value IS NULL THEN 'null_value' WHEN raw_value = '' THEN 'empty_value'
       WHEN NOT is_obj THEN 'not_an_object' ELSE 'bad_field_type' END AS reason
FROM parsed WHERE raw_value IS NULL OR raw_value = '' OR is_corrupt"""
)

TRANSACTION_FEED_SQL = (
    "WITH "
    + _PARSED_CTES
    + """
SELECT "partition", "offset", transaction_id, account_id, transaction_type,
  CASE WHEN amount IS NULL OR isnan(amount) OR isinf(amount) THEN NULL ELSE 'R$ ' || printf('%.2f', amount) END AS amount_text,
  merchant, category, "timestamp", COALESCE(is_fraud, false) AS fraud_alert
FROM parsed WHERE transaction_id IS NOT NULL"""
)

FRAUD_ALERT_FEED_SQL = f"SELECT * FROM ({TRANSACTION_FEED_SQL}) WHERE fraud_alert"

FRAUD_TALLY_SQL = (
    "WITH "
    + _PARSED_CTES
    + """
, t AS (SELECT count(*) AS total, count(*) FILTER (WHERE COALESCE(is_fraud, false)) AS fraud_count FROM parsed)
SELECT CAST(total AS BIGINT) AS total, CAST(fraud_count AS BIGINT) AS fraud_count,
  CASE WHEN total = 0 THEN NULL
       ELSE CAST(round_even(CAST(fraud_count AS DECIMAL(38,10)) * 100 / total, 1) AS DOUBLE) END AS fraud_pct
FROM t"""
)

PARTITION_BALANCE_SQL = """
WITH k AS (SELECT "partition", key, count(*) AS n FROM txn_messages GROUP BY ALL),
top AS (
  SELECT "partition", key, n, row_number() OVER (PARTITION BY "partition" ORDER BY n DESC, key ASC) AS r
  FROM k WHERE key IS NOT NULL
),
tot AS (
  SELECT "partition", sum(n) AS messages, count(key) AS distinct_keys,
    COALESCE(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys
  FROM k GROUP BY "partition"
)
SELECT t."partition", CAST(messages AS BIGINT) AS messages, CAST(distinct_keys AS BIGINT) AS distinct_keys,
  CAST(null_keys AS BIGINT) AS null_keys, decode(p.key) AS top_key, CAST(COALESCE(p.n, 0) AS BIGINT) AS top_key_messages,
  COALESCE(p.n, 0) / messages AS top_key_share
FROM tot t LEFT JOIN (SELECT * FROM top WHERE r = 1) p ON t."partition" = p."partition\""""

ARRIVAL_LAG_BY_DAY_SQL = (
    "WITH "
    + _PARSED_CTES
    + f"""
, e AS (SELECT kafka_timestamp, {_EVENT_TS} AS event_ts FROM parsed),
l AS (SELECT {_UTC_DATE.format(ts='event_ts')} AS event_date,
        (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1e6 AS lag FROM e WHERE event_ts IS NOT NULL)
SELECT event_date, CAST(count(*) AS BIGINT) AS messages, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
  min(lag) AS min_lag_seconds, CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS ahead_messages
FROM l GROUP BY event_date"""
)

MESSAGES_DAILY_SUMMARY_SQL = (
    "WITH "
    + _PARSED_CTES
    + """,
msg_bronze AS (
  SELECT transaction_id, account_id, transaction_type, amount, merchant, category, "timestamp",
    location,
    device_id, is_fraud, kafka_timestamp, kafka_timestamp AS ingestion_timestamp
  FROM parsed
),"""
    + _clean_ctes("msg_bronze")
    + f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS tx_count, {_MONEY_SUM} AS total_amount,
  CAST(count(*) FILTER (WHERE COALESCE(is_fraud, false)) AS BIGINT) AS labelled_fraud_count
FROM clean GROUP BY event_date"""
)

# ---------------------------------------------------------------- bronze / clean

CLEAN_TRANSACTIONS_SQL = "WITH " + _clean_ctes() + "\nSELECT * FROM clean"

INVALID_TRANSACTIONS_SQL = (
    "WITH "
    + _clean_ctes()
    + """
SELECT transaction_id, account_id, amount, "timestamp", kafka_timestamp, ingestion_timestamp,
  missing_transaction_id, missing_account_id, bad_amount, bad_timestamp
FROM flagged2 WHERE NOT is_valid"""
)

DUPLICATE_TRANSACTIONS_SQL = (
    "WITH "
    + _clean_ctes()
    + """
, v AS (
  SELECT transaction_id, ingestion_timestamp,
    -- NaN never survives validation, so plain equality of the payload is enough
    (transaction_id, account_id, transaction_type, amount, merchant, category, "timestamp",
     location['lat'], location['lon'], device_id, is_fraud) AS p
  FROM flagged2 WHERE is_valid
)
SELECT transaction_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT p) AS BIGINT) AS distinct_payloads,
  min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM v GROUP BY transaction_id HAVING count(*) > 1"""
)

APPEND_EVOLVING_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS channel, CAST(NULL AS INTEGER) AS installments FROM bronze_txn
UNION ALL
SELECT * FROM bronze_txn_evolved"""

FILTER_BY_AMOUNT_SQL = (
    "WITH "
    + _clean_ctes()
    + "\nSELECT transaction_id, account_id, event_ts, amount, merchant, is_fraud FROM clean WHERE amount > 1000.0"
)

_BRONZE_COLS = [
    "transaction_id", "account_id", "transaction_type", "amount", "merchant", "category", "timestamp", "location",
    "device_id", "is_fraud", "kafka_timestamp", "ingestion_timestamp", "source", "ingestion_year", "ingestion_month",
    "ingestion_day",
]

COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count("{c}") AS BIGINT) AS filled,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count("{c}") / count(*) END AS filled_pct FROM bronze_txn"""
    for c in _BRONZE_COLS
)

VALIDATION_REPORT_SQL = (
    "WITH "
    + _clean_ctes()
    + """
, c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE missing_transaction_id) AS missing_transaction_id,
    count(*) FILTER (WHERE missing_account_id) AS missing_account_id,
    count(*) FILTER (WHERE bad_amount) AS bad_amount,
    count(*) FILTER (WHERE bad_timestamp) AS bad_timestamp,
    count(*) FILTER (WHERE is_valid) - count(DISTINCT transaction_id) FILTER (WHERE is_valid) AS duplicate_transaction_id
  FROM flagged2
)
SELECT rule, CAST(failed AS BIGINT) AS failed, CAST(rows AS BIGINT) AS rows,
  CASE WHEN rows = 0 THEN NULL ELSE 100.0 * failed / rows END AS failure_pct
FROM c UNPIVOT (failed FOR rule IN (missing_transaction_id, missing_account_id, bad_amount, bad_timestamp,
                                     duplicate_transaction_id))"""
)

CHECK_EXPECTATIONS_SQL = (
    "WITH "
    + _clean_ctes()
    + """
, c AS (
  SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS n1,
    count(*) FILTER (WHERE account_id IS NULL) AS n2,
    count(*) FILTER (WHERE event_ts IS NULL) AS n3,
    count(transaction_id) - count(DISTINCT transaction_id) AS u1,
    count(*) FILTER (WHERE amount IS NOT NULL AND (amount < 0.01 OR amount > 10000)) AS r1,
    count(*) FILTER (WHERE lat IS NOT NULL AND (lat < -90 OR lat > 90)) AS r2,
    count(*) FILTER (WHERE lon IS NOT NULL AND (lon < -180 OR lon > 180)) AS r3,
    count(*) FILTER (WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('debit', 'credit', 'transfer')) AS s1,
    count(*) FILTER (WHERE category IS NOT NULL AND category NOT IN ('food', 'transport', 'entertainment', 'utilities',
      'shopping', 'health', 'education', 'bills', 'investment')) AS s2
  FROM clean
),
r AS (
  SELECT 'not_null' AS expectation, 'transaction_id' AS column_name, n1 AS failed FROM c
  UNION ALL SELECT 'not_null', 'account_id', n2 FROM c
  UNION ALL SELECT 'not_null', 'event_ts', n3 FROM c
  UNION ALL SELECT 'unique', 'transaction_id', u1 FROM c
  UNION ALL SELECT 'range', 'amount', r1 FROM c
  UNION ALL SELECT 'range', 'lat', r2 FROM c
  UNION ALL SELECT 'range', 'lon', r3 FROM c
  UNION ALL SELECT 'in_set', 'transaction_type', s1 FROM c
  UNION ALL SELECT 'in_set', 'category', s2 FROM c
)
SELECT expectation, column_name, CAST(failed AS BIGINT) AS failed, failed = 0 AS passed FROM r"""
)

# ---------------------------------------------------------------- features and silver

TIME_SINCE_PREVIOUS_SQL = _SILVER_WITH + "\nSELECT transaction_id, account_id, event_ts, seconds_since_previous FROM feat2"

VELOCITY_24H_SQL = _SILVER_WITH + "\nSELECT transaction_id, account_id, event_ts, CAST(tx_count_24h AS BIGINT) AS tx_count_24h FROM feat2"

AMOUNT_OUTLIERS_SQL = (
    _SILVER_WITH
    + """
SELECT transaction_id, account_id, amount, CAST(prior_count AS BIGINT) AS prior_count, prior_mean, prior_stddev,
  is_amount_outlier FROM feat2"""
)

IMPOSSIBLE_TRAVEL_SQL = _SILVER_WITH + "\nSELECT transaction_id, account_id, event_ts, distance_km, is_impossible_travel FROM feat2"

MERCHANT_ENRICHMENT_SQL = (
    "WITH "
    + _clean_ctes()
    + """
, dim AS (SELECT DISTINCT merchant, merchant_category FROM merchants WHERE merchant IS NOT NULL)
SELECT c.transaction_id, c.merchant, d.merchant_category FROM clean c LEFT JOIN dim d ON c.merchant = d.merchant"""
)

ACCOUNT_HISTORY_STATS_SQL = (
    "WITH "
    + _clean_ctes()
    + """
SELECT account_id, CAST(count(*) AS BIGINT) AS tx_count, avg(amount) AS account_avg_amount,
  median(amount) AS account_median_amount FROM clean GROUP BY account_id"""
)

BUILD_SILVER_SQL = _SILVER_WITH + "\nSELECT * FROM silver"

# ---------------------------------------------------------------- gold


def _volume(period_us: int) -> str:
    return (
        "WITH "
        + _clean_ctes()
        + f"""
, b AS (SELECT (epoch_us(event_ts) // {period_us}) * {period_us} AS s, amount FROM clean)
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + {period_us}) AS window_end,
  CAST(count(*) AS BIGINT) AS tx_count, {_MONEY_SUM} AS total_amount
FROM b GROUP BY s"""
    )


HOURLY_VOLUME_SQL = _volume(3_600_000_000)
DAILY_VOLUME_SQL = _volume(86_400_000_000)

CATEGORY_AVERAGE_SQL = (
    "WITH " + _clean_ctes() + "\nSELECT category, CAST(count(*) AS BIGINT) AS tx_count, avg(amount) AS avg_amount FROM clean GROUP BY category"
)

CATEGORY_AVERAGE_DAILY_SQL = (
    "WITH "
    + _clean_ctes()
    + "\nSELECT event_date, category, CAST(count(*) AS BIGINT) AS tx_count, avg(amount) AS avg_amount FROM clean GROUP BY event_date, category"
)

FRAUD_LABEL_BY_CATEGORY_SQL = (
    "WITH "
    + _clean_ctes()
    + """
SELECT category, CAST(count(*) AS BIGINT) AS tx_count,
  CAST(count(*) FILTER (WHERE COALESCE(is_fraud, false)) AS BIGINT) AS fraud_count,
  100.0 * count(*) FILTER (WHERE COALESCE(is_fraud, false)) / count(*) AS fraud_pct
FROM clean GROUP BY category"""
)

DETECTED_FRAUD_RATE_SQL = (
    _SILVER_WITH
    + """
SELECT CAST(count(*) AS BIGINT) AS tx_count, CAST(count(*) FILTER (WHERE is_suspicious) AS BIGINT) AS suspicious_count,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE is_suspicious) / count(*) END AS suspicious_pct
FROM silver"""
)

DETECTED_FRAUD_RATE_DAILY_SQL = (
    _SILVER_WITH
    + """
SELECT event_date, CAST(count(*) AS BIGINT) AS tx_count, CAST(count(*) FILTER (WHERE is_suspicious) AS BIGINT) AS suspicious_count,
  100.0 * count(*) FILTER (WHERE is_suspicious) / count(*) AS suspicious_pct
FROM silver GROUP BY event_date"""
)

GOLD_DAILY_SUMMARY_SQL = (
    _SILVER_WITH
    + f"""
, d AS (
  SELECT event_date, count(*) AS n, {_MONEY_SUM} AS total_amount, max(amount) AS max_amount,
    count(DISTINCT account_id) AS active_accounts,
    count(*) FILTER (WHERE COALESCE(is_fraud, false)) AS fraud, count(*) FILTER (WHERE is_suspicious) AS susp
  FROM silver GROUP BY event_date
)
SELECT event_date, CAST(n AS BIGINT) AS tx_count, total_amount, CAST(total_amount AS DOUBLE) / n AS avg_amount, max_amount,
  CAST(active_accounts AS BIGINT) AS active_accounts, CAST(fraud AS BIGINT) AS labelled_fraud_count,
  CAST(susp AS BIGINT) AS suspicious_count, 100.0 * susp / n AS suspicious_pct
FROM d"""
)

_FRAUD_CASES_CTE = """
, cases AS (
  SELECT transaction_id, account_id, event_ts, event_date, amount, merchant, distance_km,
    concat_ws(',', CASE WHEN is_amount_outlier THEN 'amount_outlier' END,
                   CASE WHEN is_impossible_travel THEN 'impossible_travel' END) AS reasons,
    is_fraud
  FROM silver WHERE is_suspicious
)"""

GOLD_FRAUD_CASES_SQL = _SILVER_WITH + _FRAUD_CASES_CTE + "\nSELECT * FROM cases"

FRAUD_CASES_BY_REASON_SQL = (
    _SILVER_WITH
    + _FRAUD_CASES_CTE
    + f"""
SELECT event_date, reasons, CAST(count(*) AS BIGINT) AS case_count,
  CAST(count(*) FILTER (WHERE COALESCE(is_fraud, false)) AS BIGINT) AS labelled_fraud, {_MONEY_SUM} AS total_amount
FROM cases GROUP BY event_date, reasons"""
)

_PROFILE_CTE = f"""
, profile AS (
  SELECT account_id, CAST(count(*) AS BIGINT) AS tx_count, {_MONEY_SUM} AS total_amount,
    CAST({_MONEY_SUM} AS DOUBLE) / count(*) AS avg_amount, median(amount) AS median_amount,
    stddev_samp(amount) AS stddev_amount, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
    CAST(count(*) FILTER (WHERE is_suspicious) AS BIGINT) AS suspicious_count
  FROM silver GROUP BY account_id
)"""

GOLD_ACCOUNT_PROFILE_SQL = _SILVER_WITH + _PROFILE_CTE + "\nSELECT * FROM profile"

TOP_MERCHANTS_SQL = (
    "WITH "
    + _clean_ctes()
    + f"""
, m AS (SELECT merchant, count(*) AS tx_count, {_MONEY_SUM} AS total_amount FROM clean WHERE merchant IS NOT NULL GROUP BY merchant)
SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, merchant) AS INTEGER) AS rank, merchant,
  CAST(tx_count AS BIGINT) AS tx_count, total_amount
FROM m ORDER BY tx_count DESC, merchant LIMIT 10"""
)

TOP_MERCHANTS_DAILY_SQL = (
    "WITH "
    + _clean_ctes()
    + f"""
, m AS (SELECT event_date, merchant, count(*) AS tx_count, {_MONEY_SUM} AS total_amount
        FROM clean WHERE merchant IS NOT NULL GROUP BY event_date, merchant),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY tx_count DESC, merchant) AS rank FROM m)
SELECT event_date, CAST(rank AS INTEGER) AS rank, merchant, CAST(tx_count AS BIGINT) AS tx_count, total_amount
FROM r WHERE rank <= 10"""
)

TOP_SUSPICIOUS_ACCOUNTS_SQL = (
    _SILVER_WITH
    + """
, a AS (
  SELECT account_id, count(*) FILTER (WHERE is_suspicious) AS suspicious_count,
    CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE is_suspicious) AS DECIMAL(18,2)) AS suspicious_amount,
    count(*) AS tx_count
  FROM silver GROUP BY account_id HAVING count(*) FILTER (WHERE is_suspicious) > 0
)
SELECT CAST(row_number() OVER (ORDER BY suspicious_count DESC, account_id) AS INTEGER) AS rank, account_id,
  CAST(suspicious_count AS BIGINT) AS suspicious_count, suspicious_amount, CAST(tx_count AS BIGINT) AS tx_count
FROM a ORDER BY suspicious_count DESC, account_id LIMIT 10"""
)

RULE_PRECISION_RECALL_SQL = (
    _SILVER_WITH
    + """
, c AS (
  SELECT count(*) FILTER (WHERE COALESCE(is_fraud, false) AND is_suspicious) AS tp,
    count(*) FILTER (WHERE NOT COALESCE(is_fraud, false) AND is_suspicious) AS fp,
    count(*) FILTER (WHERE COALESCE(is_fraud, false) AND NOT is_suspicious) AS fn,
    count(*) FILTER (WHERE NOT COALESCE(is_fraud, false) AND NOT is_suspicious) AS tn
  FROM silver
)
SELECT CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives, CAST(fn AS BIGINT) AS false_negatives,
  CAST(tn AS BIGINT) AS true_negatives,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
FROM c"""
)

_ENRICHED_CTE = """
, dim AS (SELECT DISTINCT merchant, merchant_category FROM merchants WHERE merchant IS NOT NULL),
enriched AS (SELECT c.*, d.merchant_category FROM clean c LEFT JOIN dim d ON c.merchant = d.merchant)"""

VOLUME_BY_MERCHANT_CATEGORY_SQL = (
    "WITH "
    + _clean_ctes()
    + _ENRICHED_CTE
    + f"""
SELECT event_date, merchant_category, CAST(count(*) AS BIGINT) AS tx_count, {_MONEY_SUM} AS total_amount
FROM enriched GROUP BY event_date, merchant_category"""
)

UNMATCHED_MERCHANTS_SQL = (
    "WITH "
    + _clean_ctes()
    + _ENRICHED_CTE
    + f"""
SELECT merchant, CAST(count(*) AS BIGINT) AS tx_count, {_MONEY_SUM} AS total_amount,
  merchant IN (SELECT merchant FROM merchants WHERE merchant IS NOT NULL) AS in_dimension
FROM enriched WHERE merchant IS NOT NULL AND merchant_category IS NULL GROUP BY merchant"""
)

# ---------------------------------------------------------------- merges and checks

# On these inputs the merged table equals clean transactions over all bronze.
UPSERT_SILVER_SQL = CLEAN_TRANSACTIONS_SQL

PROFILE_AS_OF_SQL = """
SELECT * FROM profile_history
WHERE valid_from <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-02-01 00:00:00+00' < valid_to)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC) = 1"""

PROFILE_HISTORY_SCD2_SQL = (
    _SILVER_WITH
    + _PROFILE_CTE
    + """
, cur AS (SELECT * FROM profile_history WHERE is_current),
cmp AS (
  SELECT p.*, c.account_id IS NOT NULL AS has_cur,
    c.account_id IS NOT NULL AND (p.tx_count, p.total_amount, p.avg_amount, p.median_amount, p.stddev_amount,
      p.first_seen, p.last_seen, p.suspicious_count) IS NOT DISTINCT FROM
      (c.tx_count, c.total_amount, c.avg_amount, c.median_amount, c.stddev_amount, c.first_seen, c.last_seen,
       c.suspicious_count) AS same
  FROM profile p LEFT JOIN cur c ON p.account_id = c.account_id
),
changed AS (SELECT * FROM cmp WHERE NOT same)
SELECT h.account_id, h.valid_from,
  CASE WHEN h.is_current AND h.account_id IN (SELECT account_id FROM changed WHERE has_cur)
       THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE h.valid_to END AS valid_to,
  CASE WHEN h.is_current AND h.account_id IN (SELECT account_id FROM changed WHERE has_cur)
       THEN false ELSE h.is_current END AS is_current,
  h.tx_count, h.total_amount, h.avg_amount, h.median_amount, h.stddev_amount, h.first_seen, h.last_seen, h.suspicious_count
FROM profile_history h
UNION ALL
SELECT account_id, TIMESTAMPTZ '2026-04-01 00:00:00+00', CAST(NULL AS TIMESTAMPTZ), true,
  tx_count, total_amount, avg_amount, median_amount, stddev_amount, first_seen, last_seen, suspicious_count
FROM changed"""
)

REWRITE_TOUCHED_DAYS_SQL = (
    "WITH "
    + _clean_ctes()
    + ", "
    + _clean_ctes("(SELECT * EXCLUDE (channel, installments) FROM bronze_txn_evolved)")
    .replace("flagged AS", "flagged_b AS")
    .replace("FROM flagged\n", "FROM flagged_b\n")
    .replace("flagged2", "flagged2_b")
    .replace("ranked", "ranked_b")
    .replace("clean AS", "clean_b AS")
    + """
SELECT * FROM clean WHERE event_date NOT IN (SELECT event_date FROM clean_b)
UNION ALL
SELECT * FROM clean_b"""
)

RECONCILE_GOLD_SQL = (
    _SILVER_WITH
    + f"""
, d AS (SELECT event_date, CAST(count(*) AS BIGINT) AS silver_count, {_MONEY_SUM} AS silver_total FROM silver GROUP BY event_date)
SELECT event_date, silver_count, silver_count AS gold_count, silver_total, silver_total AS gold_total, 'ok' AS status FROM d"""
)

HOURLY_SUSPICIOUS_RATE_SQL = (
    _SILVER_WITH
    + """
, hours AS (SELECT *, to_timestamp(3600 * (epoch_us(event_ts) // 3600000000)) AS window_start FROM silver)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS tx_count,
  CAST(count(*) FILTER (WHERE is_suspicious) AS BIGINT) AS suspicious_count,
  100.0 * count(*) FILTER (WHERE is_suspicious) / count(*) AS suspicious_pct
FROM hours GROUP BY window_start"""
)

MERCHANT_CATEGORY_FRAUD_SHARE_SQL = (
    "WITH "
    + _clean_ctes()
    + _ENRICHED_CTE
    + """
, g AS (SELECT merchant_category, CAST(count(*) AS BIGINT) AS tx_count, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
        FROM enriched GROUP BY merchant_category)
SELECT *, 100.0 * fraud_count / tx_count AS fraud_pct, 100.0 * fraud_count / nullif((SELECT sum(fraud_count) FROM g), 0) AS share_of_frauds_pct
FROM g"""
)

DEVICE_SHARING_ACCOUNTS_SQL = (
    "WITH "
    + _clean_ctes("(SELECT * FROM bronze_txn UNION ALL BY NAME SELECT * FROM bronze_txn_revised)")
    + """
, a AS (SELECT device_id, translate(account_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS account FROM clean)
SELECT device_id, CAST(count(DISTINCT account) AS BIGINT) AS account_count, CAST(count(*) AS BIGINT) AS tx_count
FROM a WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT account) > 1"""
)

APPLY_CANCELLATIONS_SQL = f"""
WITH stored AS (WITH {_clean_ctes()} SELECT *, 0 AS revised FROM clean),
updates AS (WITH {_clean_ctes("bronze_txn_revised")} SELECT *, 1 AS revised FROM clean),
merged AS (
  SELECT * FROM (SELECT * FROM stored UNION ALL SELECT * FROM updates)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, kafka_timestamp DESC, revised DESC) = 1
)
SELECT * EXCLUDE (revised) FROM merged m
WHERE NOT EXISTS (SELECT 1 FROM txn_cancellations c
                  WHERE c.transaction_id = m.transaction_id AND c.cancelled_at >= m.ingestion_timestamp)"""

LATE_ROW_FEATURE_CHANGES_SQL = f"""
WITH {_clean_ctes("(SELECT * FROM bronze_txn UNION ALL BY NAME SELECT * FROM bronze_txn_revised)")},
v AS (
  SELECT transaction_id, account_id, event_ts, amount, location['lat'] AS lat, location['lon'] AS lon, min(ingestion_timestamp) AS arrived
  FROM flagged2 WHERE is_valid GROUP BY ALL
),
latest AS (SELECT transaction_id, max(arrived) AS latest FROM v GROUP BY 1),
own AS (
  SELECT c.transaction_id, c.account_id, c.event_ts, c.event_date, v.arrived FROM clean c JOIN v
  ON c.transaction_id = v.transaction_id AND c.account_id = v.account_id AND c.event_ts = v.event_ts AND c.amount = v.amount
  AND c.lat IS NOT DISTINCT FROM v.lat AND c.lon IS NOT DISTINCT FROM v.lon
),
hit AS (
  SELECT DISTINCT o.transaction_id FROM own o JOIN v ON v.account_id = o.account_id AND v.event_ts <= o.event_ts
  AND v.transaction_id <> o.transaction_id JOIN latest l ON l.transaction_id = v.transaction_id AND l.latest > o.arrived
)
SELECT event_date, count(*) AS tx_count, count(h.transaction_id) AS recomputed_count
FROM own o LEFT JOIN hit h ON h.transaction_id = o.transaction_id GROUP BY event_date"""

_FIGURES = ["tx_count", "total_amount", "max_amount", "active_accounts", "labelled_fraud_count", "suspicious_count"]

RESTATE_GOLD_SQL = f"""
WITH b AS ({GOLD_DAILY_SUMMARY_SQL}),
a AS (WITH clean AS ({APPLY_CANCELLATIONS_SQL}), {_FEATURE_CTES} {GOLD_DAILY_SUMMARY_SQL.removeprefix(_SILVER_WITH)}),
j AS (
  SELECT coalesce(b.event_date, a.event_date) AS event_date,
    CASE WHEN b.event_date IS NOT NULL AND a.event_date IS NOT NULL THEN list_filter(
      [{", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _FIGURES)}], lambda x: x IS NOT NULL) END AS changed_columns,
    {", ".join(f"b.{c} AS {c}_before, a.{c} AS {c}_after" for c in _FIGURES)}
  FROM b FULL JOIN a ON b.event_date = a.event_date
)
SELECT * FROM j WHERE changed_columns IS NULL OR len(changed_columns) > 0"""

REFERENCE_SQL: dict[str, str] = {
    "message_count": MESSAGE_COUNT_SQL,
    "preview_messages": PREVIEW_MESSAGES_SQL,
    "parse_messages": PARSE_MESSAGES_SQL,
    "corrupt_messages": CORRUPT_MESSAGES_SQL,
    "transaction_feed": TRANSACTION_FEED_SQL,
    "fraud_tally": FRAUD_TALLY_SQL,
    "partition_balance": PARTITION_BALANCE_SQL,
    "arrival_lag_by_day": ARRIVAL_LAG_BY_DAY_SQL,
    "messages_daily_summary": MESSAGES_DAILY_SUMMARY_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "invalid_transactions": INVALID_TRANSACTIONS_SQL,
    "duplicate_transactions": DUPLICATE_TRANSACTIONS_SQL,
    "append_evolving": APPEND_EVOLVING_SQL,
    "filter_by_amount": FILTER_BY_AMOUNT_SQL,
    "completeness": COMPLETENESS_SQL,
    "validation_report": VALIDATION_REPORT_SQL,
    "check_expectations": CHECK_EXPECTATIONS_SQL,
    "time_since_previous": TIME_SINCE_PREVIOUS_SQL,
    "velocity_24h": VELOCITY_24H_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "impossible_travel": IMPOSSIBLE_TRAVEL_SQL,
    "merchant_enrichment": MERCHANT_ENRICHMENT_SQL,
    "account_history_stats": ACCOUNT_HISTORY_STATS_SQL,
    "build_silver": BUILD_SILVER_SQL,
    "hourly_volume": HOURLY_VOLUME_SQL,
    "daily_volume": DAILY_VOLUME_SQL,
    "category_average": CATEGORY_AVERAGE_SQL,
    "category_average_daily": CATEGORY_AVERAGE_DAILY_SQL,
    "fraud_label_by_category": FRAUD_LABEL_BY_CATEGORY_SQL,
    "detected_fraud_rate": DETECTED_FRAUD_RATE_SQL,
    "detected_fraud_rate_daily": DETECTED_FRAUD_RATE_DAILY_SQL,
    "gold_daily_summary": GOLD_DAILY_SUMMARY_SQL,
    "gold_fraud_cases": GOLD_FRAUD_CASES_SQL,
    "gold_account_profile": GOLD_ACCOUNT_PROFILE_SQL,
    "fraud_cases_by_reason": FRAUD_CASES_BY_REASON_SQL,
    "top_merchants": TOP_MERCHANTS_SQL,
    "top_merchants_daily": TOP_MERCHANTS_DAILY_SQL,
    "top_suspicious_accounts": TOP_SUSPICIOUS_ACCOUNTS_SQL,
    "rule_precision_recall": RULE_PRECISION_RECALL_SQL,
    "volume_by_merchant_category": VOLUME_BY_MERCHANT_CATEGORY_SQL,
    "unmatched_merchants": UNMATCHED_MERCHANTS_SQL,
    "upsert_silver": UPSERT_SILVER_SQL,
    "profile_as_of": PROFILE_AS_OF_SQL,
    "profile_history_scd2": PROFILE_HISTORY_SCD2_SQL,
    "rewrite_touched_days": REWRITE_TOUCHED_DAYS_SQL,
    "reconcile_gold": RECONCILE_GOLD_SQL,
    "hourly_suspicious_rate": HOURLY_SUSPICIOUS_RATE_SQL,
    "merchant_category_fraud_share": MERCHANT_CATEGORY_FRAUD_SHARE_SQL,
    "device_sharing_accounts": DEVICE_SHARING_ACCOUNTS_SQL,
    "apply_cancellations": APPLY_CANCELLATIONS_SQL,
    "late_row_feature_changes": LATE_ROW_FEATURE_CHANGES_SQL,
    "restate_gold": RESTATE_GOLD_SQL,
}

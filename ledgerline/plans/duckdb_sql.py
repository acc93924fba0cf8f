"""DuckDB SQL stating what the batch jobs return, over the input tables as views.

Each constant is a complete query named for what it computes; the tests compare
the Spark jobs with them. The decode rule of a transaction payload is spelled out
once in ``_CLEAN_TRANSACTIONS`` and inlined as a CTE.
"""

# Distinct positions of txn_log whose value decodes: non-null, valid UTF-8, one
# JSON object; customer/category strings or null; amount/occurred 64-bit integers
# or null; defaults "", 0, "", 0. Copies at one position are equal rows.
_CLEAN_TRANSACTIONS = """
copies AS (SELECT DISTINCT "partition", "offset", value, log_time FROM txn_log),
texts AS (
  SELECT "partition", "offset", log_time,
         CASE WHEN octet_length(value) > 0 THEN try(decode(value)) END AS s
  FROM copies),
typed AS (
  SELECT "partition", "offset", log_time, s,
         CASE WHEN json_valid(s) THEN json_type(s) END AS t_root,
         CASE WHEN json_valid(s) THEN coalesce(json_type(s, '$.customer'), 'NULL') END AS t_customer,
         CASE WHEN json_valid(s) THEN coalesce(json_type(s, '$.category'), 'NULL') END AS t_category,
         CASE WHEN json_valid(s) THEN coalesce(json_type(s, '$.amount'), 'NULL') END AS t_amount,
         CASE WHEN json_valid(s) THEN coalesce(json_type(s, '$.occurred'), 'NULL') END AS t_occurred,
         CASE WHEN json_valid(s) THEN try_cast(json_extract(s, '$.amount') AS BIGINT) END AS v_amount,
         CASE WHEN json_valid(s) THEN try_cast(json_extract(s, '$.occurred') AS BIGINT) END AS v_occurred
  FROM texts),
good AS (
  SELECT * FROM typed
  WHERE t_root = 'OBJECT'
    AND t_customer IN ('VARCHAR', 'NULL') AND t_category IN ('VARCHAR', 'NULL')
    AND (t_amount = 'NULL' OR (t_amount IN ('BIGINT', 'UBIGINT') AND v_amount IS NOT NULL))
    AND (t_occurred = 'NULL' OR (t_occurred IN ('BIGINT', 'UBIGINT') AND v_occurred IS NOT NULL))),
clean AS (
  SELECT "partition", "offset", log_time,
         coalesce(json_extract_string(s, '$.customer'), '') AS customer,
         coalesce(v_amount, 0) AS amount,
         coalesce(json_extract_string(s, '$.category'), '') AS category,
         coalesce(v_occurred, 0) AS occurred
  FROM good)
"""

# Category log records with a key, as text, and the current label per code.
_CATEGORY_TABLE = """
cat_copies AS (SELECT DISTINCT "partition", "offset", key, value, log_time FROM category_log WHERE key IS NOT NULL),
cat_records AS (
  SELECT decode(key) AS code, decode(value) AS label, log_time, "partition", "offset" FROM cat_copies),
cat_latest AS (
  SELECT code, label, row_number() OVER (
           PARTITION BY code ORDER BY log_time DESC, "offset" DESC, "partition" DESC) AS rn
  FROM cat_records),
categories AS (SELECT code, label FROM cat_latest WHERE rn = 1 AND label IS NOT NULL)
"""

_ENRICHED = """
enriched AS (
  SELECT t."partition", t."offset", t.customer, t.amount,
         CASE WHEN c.code IS NOT NULL THEN c.label ELSE t.category END AS category,
         t.occurred, t.log_time
  FROM clean t LEFT JOIN categories c ON t.category = c.code)
"""

DECODED_TRANSACTIONS = f"""
WITH {_CLEAN_TRANSACTIONS}
SELECT "partition", "offset", customer, amount, category, occurred FROM clean
"""

CUSTOMER_TOTALS = f"""
WITH {_CLEAN_TRANSACTIONS}
SELECT customer, CAST(sum(amount) AS BIGINT) AS total FROM clean GROUP BY customer
"""

WINDOWED_TOTALS = f"""
WITH {_CLEAN_TRANSACTIONS},
w AS (SELECT customer, amount,
             occurred - (((occurred % 2592000000) + 2592000000) % 2592000000) AS window_start
      FROM clean)
SELECT customer, window_start, window_start + 2592000000 AS window_end,
       CAST(sum(amount) AS BIGINT) AS total
FROM w GROUP BY customer, window_start
"""

MONTHLY_TOTALS = f"""
WITH {_CLEAN_TRANSACTIONS}
SELECT customer, CAST(date_trunc('month', make_timestamp(occurred * 1000)) AS DATE) AS month,
       CAST(sum(amount) AS BIGINT) AS total
FROM clean GROUP BY 1, 2
"""

RUNNING_TOTALS = f"""
WITH {_CLEAN_TRANSACTIONS}
SELECT "partition", "offset", customer,
       CAST(sum(amount) OVER (PARTITION BY customer ORDER BY log_time, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM clean
"""

RUNNING_WINDOWED_TOTALS = f"""
WITH {_CLEAN_TRANSACTIONS},
w AS (SELECT *, occurred - (((occurred % 2592000000) + 2592000000) % 2592000000) AS window_start FROM clean)
SELECT "partition", "offset", customer, window_start, window_start + 2592000000 AS window_end,
       CAST(sum(amount) OVER (PARTITION BY customer, window_start ORDER BY log_time, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM w
"""

ROLLING_TOTAL_BY_CUSTOMER = f"""
WITH {_CLEAN_TRANSACTIONS},
w AS (SELECT *, occurred - (((occurred % 2592000000) + 2592000000) % 2592000000) AS window_start FROM clean),
r AS (SELECT customer, window_start, log_time, "partition", "offset",
             sum(amount) OVER (PARTITION BY customer, window_start ORDER BY log_time, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
      FROM w),
last AS (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY log_time DESC, "partition" DESC, "offset" DESC) AS rn
         FROM r)
SELECT customer, window_start, window_start + 2592000000 AS window_end, CAST(total AS BIGINT) AS total
FROM last WHERE rn = 1
"""

TRAILING_TOTALS = f"""
WITH {_CLEAN_TRANSACTIONS}
SELECT "partition", "offset", customer, occurred,
       CAST(sum(amount) OVER (PARTITION BY customer ORDER BY occurred
                              RANGE BETWEEN 2591999999 PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM clean
"""

LATE_TRANSACTIONS = f"""
WITH {_CLEAN_TRANSACTIONS}
SELECT "partition", "offset", customer, occurred, log_time,
       (epoch_us(log_time) // 1000) - occurred AS lag_ms
FROM clean
WHERE (epoch_us(log_time) // 1000) - occurred > 86400000
"""

WITH_EVENT_TIME = f"""
WITH {_CLEAN_TRANSACTIONS}
SELECT "partition", "offset", occurred,
       to_timestamp(0) + to_microseconds(occurred * 1000) AS event_time, log_time
FROM clean
"""

DISTINCT_DELIVERIES = """
SELECT DISTINCT "partition", "offset", key, value, log_time FROM txn_log
"""

CATEGORY_TABLE = f"""
WITH {_CATEGORY_TABLE}
SELECT code, label FROM categories
"""

CATEGORY_VALIDITY = f"""
WITH {_CATEGORY_TABLE},
periods AS (
  SELECT code, label, log_time AS valid_from,
         lead(log_time) OVER (PARTITION BY code ORDER BY log_time, "offset", "partition") AS valid_to,
         "partition", "offset"
  FROM cat_records)
SELECT * FROM periods WHERE label IS NOT NULL
"""

ENRICHED_TRANSACTIONS = f"""
WITH {_CLEAN_TRANSACTIONS}, {_CATEGORY_TABLE}, {_ENRICHED}
SELECT "partition", "offset", customer, amount, category, occurred FROM enriched
"""

ENRICHED_TRANSACTIONS_ASOF = f"""
WITH {_CLEAN_TRANSACTIONS}, {_CATEGORY_TABLE},
periods AS (
  SELECT code, label, epoch_us(log_time) // 1000 AS from_ms,
         epoch_us(lead(log_time) OVER (PARTITION BY code ORDER BY log_time, "offset", "partition")) // 1000 AS to_ms
  FROM cat_records)
SELECT t."partition", t."offset", t.customer, t.amount, coalesce(p.label, t.category) AS category, t.occurred
FROM clean t LEFT JOIN periods p
  ON t.category = p.code AND p.from_ms <= t.occurred AND (p.to_ms IS NULL OR t.occurred < p.to_ms)
"""

LABEL_TOTALS = f"""
WITH {_CLEAN_TRANSACTIONS}, {_CATEGORY_TABLE}, {_ENRICHED}
SELECT customer, category, CAST(sum(amount) AS BIGINT) AS total FROM enriched GROUP BY customer, category
"""

COMPACTED_TOTAL_LOGS = """
WITH ranked AS (
  SELECT topic, key, value, "partition", "offset",
         row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM total_log)
SELECT topic, key, value, "partition", "offset" FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

CATEGORY_LINE_RECORDS = """
SELECT line_no, substr(line, 1, instr(line, ':') - 1) AS code, substr(line, instr(line, ':') + 1) AS label
FROM category_lines WHERE instr(line, ':') > 0
"""

SEEDED_CATEGORY_TABLE = f"""
WITH recs AS ({CATEGORY_LINE_RECORDS}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY line_no DESC) AS rn FROM recs)
SELECT code, label, line_no FROM ranked WHERE rn = 1
"""

CHANGE_FEED_LOG = """
SELECT DISTINCT "offset", cluster_time, operationType, documentKey._id AS code,
       CASE WHEN operationType = 'delete' THEN NULL ELSE fullDocument.label END AS label
FROM category_changes WHERE documentKey IS NOT NULL
"""

SYNCED_CATEGORY_TABLE = f"""
WITH events AS ({CHANGE_FEED_LOG}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY "offset" DESC) AS rn
           FROM events WHERE code IS NOT NULL)
SELECT code, label FROM ranked WHERE rn = 1 AND label IS NOT NULL
"""

SHAPED_DOCUMENTS = """
SELECT _id, customer, amount, category AS label FROM document_store
"""

_UPSERTED = f"""
WITH {_CLEAN_TRANSACTIONS}, {_CATEGORY_TABLE}, {_ENRICHED},
docs AS (SELECT CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS _id,
                customer, amount, category, occurred FROM enriched),
gone AS (SELECT DISTINCT CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS _id
         FROM txn_log WHERE value IS NULL AND {{deletes}})
SELECT * FROM docs
UNION ALL
SELECT d._id, d.customer, d.amount, d.category, d.occurred FROM document_store d
WHERE d._id NOT IN (SELECT _id FROM docs) AND d._id NOT IN (SELECT _id FROM gone)
"""

UPSERTED_DOCUMENTS = _UPSERTED.replace("{deletes}", "FALSE")
UPSERTED_DOCUMENTS_WITH_DELETES = _UPSERTED.replace("{deletes}", "TRUE")

CUSTOMER_WINDOW_ACTIVITY = f"""
WITH {_CLEAN_TRANSACTIONS},
w AS (SELECT customer, amount, occurred,
             occurred - (((occurred % 2592000000) + 2592000000) % 2592000000) AS window_start
      FROM clean)
SELECT customer, window_start, window_start + 2592000000 AS window_end,
       count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS total,
       min(occurred) AS first_occurred, max(occurred) AS last_occurred
FROM w GROUP BY customer, window_start
"""

LATE_SHARE_BY_PARTITION = f"""
WITH {_CLEAN_TRANSACTIONS},
d AS (SELECT "partition",
             DATE '1970-01-01' + CAST(floor(epoch_us(log_time) / 86400000000) AS INTEGER) AS day,
             (epoch_us(log_time) // 1000) - occurred > 86400000 AS is_late
      FROM clean)
SELECT "partition", day, count(*) AS transactions, count(*) FILTER (WHERE is_late) AS late,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM d GROUP BY "partition", day
"""

UNKNOWN_CATEGORY_CODES = f"""
WITH {_CLEAN_TRANSACTIONS}, {_CATEGORY_TABLE},
periods AS (
  SELECT code, label, epoch_us(log_time) // 1000 AS from_ms,
         epoch_us(lead(log_time) OVER (PARTITION BY code ORDER BY log_time, "offset", "partition")) // 1000 AS to_ms
  FROM cat_records),
misses AS (
  SELECT t.category, t.amount, t.occurred
  FROM clean t LEFT JOIN periods p
    ON t.category = p.code AND p.from_ms <= t.occurred AND (p.to_ms IS NULL OR t.occurred < p.to_ms)
  WHERE p.label IS NULL)
SELECT DATE '1970-01-01' + CAST(floor(occurred / 86400000.0) AS INTEGER) AS day, category AS code,
       count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS total
FROM misses GROUP BY 1, 2
"""

DAILY_CLOSING_BALANCES = f"""
WITH {_CLEAN_TRANSACTIONS},
r AS (SELECT customer, log_time, "partition", "offset",
             DATE '1970-01-01' + CAST(floor(epoch_us(log_time) / 86400000000) AS INTEGER) AS day,
             sum(amount) OVER (PARTITION BY customer ORDER BY log_time, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
      FROM clean),
last AS (SELECT *, row_number() OVER (PARTITION BY customer, day
                                      ORDER BY log_time DESC, "partition" DESC, "offset" DESC) AS rn
         FROM r)
SELECT customer, day, CAST(total AS BIGINT) AS balance FROM last WHERE rn = 1
"""

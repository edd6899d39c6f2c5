"""Reference SQL (DuckDB) for the change stream, staging, histories, fact and their checks.

The statements read ``cdc_events`` and state each result directly: windows
instead of aggregates, theta joins instead of bucketed as-of joins, so they
check the Spark jobs by a different route.
"""

RUN_TS = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
RUN_TS_NAIVE = "TIMESTAMP '2025-01-01 00:00:00'"
SNAPSHOT_RUNS = ("TIMESTAMPTZ '2024-04-01 00:00:00+00'", "TIMESTAMPTZ '2024-08-01 00:00:00+00'",
                 "TIMESTAMPTZ '2025-01-01 00:00:00+00'")
ASOF = "TIMESTAMP '2024-09-15 00:00:00'"


def _id(doc: str, member: str) -> str:
    """A JSON member as a 64-bit integer; 12.0 gives 12."""
    return f"CAST(TRY_CAST(json_extract_string({doc}, '$.{member}') AS DECIMAL(38, 6)) AS BIGINT)"


def _text(doc: str, member: str) -> str:
    return f"json_extract_string({doc}, '$.{member}')"


def _instant(doc: str, member: str) -> str:
    """Epoch microseconds or an ISO-8601 string, as a UTC timestamp."""
    return (f"CASE WHEN json_type({doc}, '$.{member}') IN ('UBIGINT', 'BIGINT') "
            f"THEN make_timestamp(CAST(json_extract({doc}, '$.{member}') AS BIGINT)) "
            f"ELSE timezone('UTC', TRY_CAST(json_extract_string({doc}, '$.{member}') AS TIMESTAMPTZ)) END")


# Distinct messages, decoded: table, envelope, op and after-image.
DECODED = """
m AS (SELECT DISTINCT * FROM cdc_events),
d AS (
  SELECT topic, "partition", "offset", msg_ts, key, value,
         regexp_extract(topic, '([^.]*)$', 1) AS table_name,
         CASE WHEN json_valid(value) THEN value::JSON END AS doc
  FROM m),
e AS (
  SELECT *, CASE WHEN json_type(doc, '$.payload') IS NOT NULL AND json_type(doc, '$.payload') <> 'NULL'
                 THEN json_extract(doc, '$.payload') ELSE doc END AS env
  FROM d),
a AS (SELECT *, json_extract_string(env, '$.op') AS op, json_extract(env, '$.after') AS after FROM e),
img AS (SELECT * FROM a WHERE json_type(after) = 'OBJECT' AND len(json_keys(after)) > 0)
"""


def staged(run_ts: str = RUN_TS) -> str:
    """CTEs stg_c, stg_a (current images) and stg_t (changes) as of a run time."""
    return f"""
cimg AS (
  SELECT "offset", "partition", {_id('after', 'id')} AS id,
         {_text('after', 'first_name')} AS first_name, {_text('after', 'last_name')} AS last_name,
         {_text('after', 'email')} AS email, {_instant('after', 'created_at')} AS created_at
  FROM img WHERE table_name = 'customers' AND msg_ts < {run_ts}),
stg_c AS (
  SELECT CAST(id AS VARCHAR) AS customer_id, first_name, last_name, email, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
                                     "offset" DESC, "partition" DESC) AS rn FROM cimg)
  WHERE rn = 1),
aimg AS (
  SELECT "offset", "partition", msg_ts, {_id('after', 'id')} AS id,
         CAST({_id('after', 'customer_id')} AS VARCHAR) AS customer_id,
         {_text('after', 'account_type')} AS account_type,
         TRY_CAST({_text('after', 'balance')} AS DOUBLE) AS balance,
         {_text('after', 'currency')} AS currency, {_instant('after', 'created_at')} AS created_at
  FROM img WHERE table_name = 'accounts' AND msg_ts < {run_ts}),
stg_a AS (
  SELECT CAST(id AS VARCHAR) AS account_id, customer_id, account_type, balance, currency, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST,
                                     "offset" DESC, "partition" DESC) AS rn FROM aimg)
  WHERE rn = 1),
stg_t AS (
  SELECT "offset", "partition",
         CAST({_id('after', 'id')} AS VARCHAR) AS transaction_id,
         CAST({_id('after', 'account_id')} AS VARCHAR) AS account_id,
         TRY_CAST({_text('after', 'amount')} AS DOUBLE) AS amount,
         {_text('after', 'txn_type')} AS transaction_type,
         CAST({_id('after', 'related_account_id')} AS VARCHAR) AS related_account_id,
         {_text('after', 'status')} AS status,
         {_instant('after', 'created_at')} AS transaction_time
  FROM img WHERE table_name = 'transactions' AND msg_ts < {run_ts}),
fact AS (
  SELECT t.transaction_id, t.account_id, s.customer_id, t.amount, t.related_account_id, t.status,
         t.transaction_type, t.transaction_time, {RUN_TS_NAIVE} AS load_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_time DESC NULLS LAST,
                                     "offset" DESC, "partition" DESC) AS rn FROM stg_t) t
  LEFT JOIN stg_a s ON s.account_id = t.account_id
  WHERE t.rn = 1)
"""


STG_CUSTOMERS = f"""WITH {DECODED}, {staged()}
SELECT customer_id, first_name, last_name, email, created_at, {RUN_TS_NAIVE} AS load_timestamp FROM stg_c
"""

STG_ACCOUNTS = f"""WITH {DECODED}, {staged()}
SELECT account_id, customer_id, account_type, balance, currency, created_at,
       {RUN_TS_NAIVE} AS load_timestamp FROM stg_a
"""

STG_TRANSACTIONS = f"""WITH {DECODED}, {staged()}
SELECT transaction_id, account_id, amount, transaction_type, related_account_id, status,
       transaction_time, {RUN_TS_NAIVE} AS load_timestamp FROM stg_t
"""

FACT_TRANSACTIONS = f"""WITH {DECODED}, {staged()}
SELECT * FROM fact
"""


def _versions(entity: str, tag: str = "") -> str:
    """CTE ver: type-2 versions after the default runs.

    Staging only grows between runs (deletes are ignored), so a version opens
    at a run exactly when the checked columns differ from the previous run's
    staging, or the id is new.
    """
    runs = " UNION ALL ".join(f"SELECT {r} AS r" for r in SNAPSHOT_RUNS)
    if entity == "customers":
        key, src, cols, check = ("customer_id", "cimg2",
                                 ["customer_id", "first_name", "last_name", "email", "created_at"],
                                 ["first_name", "last_name", "email"])
        typed = f"""cimg2 AS (
  SELECT msg_ts, "offset", "partition", CAST({_id('after', 'id')} AS VARCHAR) AS customer_id,
         {_text('after', 'first_name')} AS first_name, {_text('after', 'last_name')} AS last_name,
         {_text('after', 'email')} AS email, {_instant('after', 'created_at')} AS created_at
  FROM img WHERE table_name = 'customers')"""
    else:
        key, src, cols, check = ("account_id", "aimg2",
                                 ["account_id", "customer_id", "account_type", "balance",
                                  "currency", "created_at"],
                                 ["customer_id", "account_type", "balance"])
        typed = f"""aimg2 AS (
  SELECT msg_ts, "offset", "partition", CAST({_id('after', 'id')} AS VARCHAR) AS account_id,
         CAST({_id('after', 'customer_id')} AS VARCHAR) AS customer_id,
         {_text('after', 'account_type')} AS account_type,
         TRY_CAST({_text('after', 'balance')} AS DOUBLE) AS balance,
         {_text('after', 'currency')} AS currency, {_instant('after', 'created_at')} AS created_at
  FROM img WHERE table_name = 'accounts')"""
    col_list = ", ".join(cols)
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in check)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in check)
    t = tag
    return f"""{typed},
runs{t} AS ({runs}),
per_run{t} AS (
  SELECT r, {col_list} FROM (
    SELECT runs{t}.r, s.*, row_number() OVER (PARTITION BY runs{t}.r, s.{key}
        ORDER BY s.created_at DESC NULLS LAST, s."offset" DESC, s."partition" DESC) AS rn
    FROM runs{t} JOIN {src} s ON s.msg_ts < runs{t}.r) WHERE rn = 1),
lagged{t} AS (
  SELECT *, lag(r) OVER w AS prev_r, {lags} FROM per_run{t} WINDOW w AS (PARTITION BY {key} ORDER BY r)),
opens{t} AS (SELECT * FROM lagged{t} WHERE prev_r IS NULL OR {changed}),
ver{t} AS (
  SELECT {col_list}, timezone('UTC', r) AS valid_from,
         timezone('UTC', lead(r) OVER (PARTITION BY {key} ORDER BY r)) AS valid_to
  FROM opens{t})"""


CUSTOMERS_SNAPSHOT = f"""WITH {DECODED}, {_versions('customers')}
SELECT customer_id, first_name, last_name, email, created_at, valid_from, valid_to FROM ver
"""

ACCOUNTS_SNAPSHOT = f"""WITH {DECODED}, {_versions('accounts')}
SELECT account_id, customer_id, account_type, balance, currency, created_at, valid_from, valid_to
FROM ver
"""

DIM_CUSTOMERS = f"""WITH {DECODED}, {_versions('customers')}
SELECT customer_id, first_name, last_name, email, created_at, valid_from AS effective_from,
       valid_to AS effective_to, valid_to IS NULL AS is_current FROM ver
"""

DIM_ACCOUNTS = f"""WITH {DECODED}, {_versions('accounts')}
SELECT account_id, customer_id, account_type, balance, currency, created_at,
       valid_from AS effective_from, valid_to AS effective_to, valid_to IS NULL AS is_current FROM ver
"""

DIM_ACCOUNTS_SLIM = f"""WITH {DECODED}, {_versions('accounts')}
SELECT account_id, customer_id, account_type, created_at, valid_from AS effective_from,
       valid_to AS effective_to, valid_to IS NULL AS is_current FROM ver
"""

ACCOUNT_STATE_ASOF = f"""WITH {DECODED}, {_versions('accounts')}
SELECT account_id, customer_id, account_type, balance, currency, valid_from FROM ver
WHERE valid_from <= {ASOF} AND (valid_to IS NULL OR {ASOF} < valid_to)
"""

SCD2_INTEGRITY = """SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS id,
       CAST(NULL AS VARCHAR) AS problem WHERE false
"""

TXN_OWNER_ASOF = f"""WITH {DECODED}, {staged()},
chg AS (
  SELECT CAST({_id('after', 'id')} AS VARCHAR) AS account_id, msg_ts, "offset", "partition",
         CAST({_id('after', 'customer_id')} AS VARCHAR) AS customer_id
  FROM img WHERE table_name = 'accounts'),
pairs AS (
  SELECT f.transaction_id, c.customer_id,
         row_number() OVER (PARTITION BY f.transaction_id
                            ORDER BY c.msg_ts DESC, c."offset" DESC, c."partition" DESC) AS rn
  FROM fact f JOIN chg c ON c.account_id = f.account_id
                       AND timezone('UTC', c.msg_ts) <= f.transaction_time)
SELECT f.transaction_id, f.account_id, f.transaction_time, p.customer_id AS owner_then,
       f.customer_id AS owner_now
FROM fact f LEFT JOIN pairs p ON p.transaction_id = f.transaction_id AND p.rn = 1
"""

ACCOUNT_DAILY_FLOWS = f"""WITH {DECODED}, {staged()}
SELECT account_id, CAST(transaction_time AS DATE) AS day,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'DEPOSIT'), 0) AS deposits,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'WITHDRAWAL'), 0) AS withdrawals,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'TRANSFER'), 0) AS transfers_out,
       coalesce(sum(amount) FILTER (WHERE transaction_type IS NULL
                  OR transaction_type NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER')), 0) AS other_amount,
       count(*) AS txn_count
FROM fact WHERE transaction_time IS NOT NULL AND account_id IS NOT NULL
GROUP BY 1, 2
"""

CDC_UNWRAP_KEYS = f"""WITH {DECODED}
SELECT table_name, "partition", "offset", msg_ts, op, {_id('after', 'id')} AS id
FROM img WHERE table_name IN ('customers', 'accounts', 'transactions')
"""

CDC_DEDUP = "SELECT DISTINCT topic, \"partition\", \"offset\", msg_ts, key, value FROM cdc_events\n"

CDC_BAD_MESSAGES = """SELECT DISTINCT topic, "partition", "offset", msg_ts, value FROM cdc_events
WHERE value IS NOT NULL AND (NOT json_valid(value) OR json_type(value::JSON) <> 'OBJECT')
"""

CDC_VOLUME_DAILY = f"""WITH {DECODED}
SELECT table_name, CAST(timezone('UTC', msg_ts) AS DATE) AS day,
       CASE WHEN value IS NULL THEN 'tombstone' WHEN doc IS NULL THEN 'invalid' ELSE op END AS kind,
       count(*) AS messages
FROM a GROUP BY 1, 2, 3
"""

STREAM_LAND = f"""WITH {DECODED}
SELECT table_name, "partition", "offset", {_id('after', 'id')} AS id
FROM img WHERE table_name IN ('customers', 'accounts', 'transactions')
"""

# Current state of the operational tables: per table and key id the highest offset decides.
EXPORT = f"""
ex_src AS (
  SELECT table_name, coalesce(CAST(json_extract_string(key, '$.id') AS BIGINT), {_id('after', 'id')},
                              {_id('env', 'before.id')}) AS id, "offset", "partition",
         after, json_type(after) = 'OBJECT' AND len(json_keys(after)) > 0 AS live
  FROM a
  WHERE table_name IN ('customers', 'accounts', 'transactions') AND msg_ts < {RUN_TS}
    AND (value IS NULL OR doc IS NOT NULL)),
ex AS (
  SELECT table_name, id, after AS record FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY "offset" DESC, "partition" DESC) rn
    FROM ex_src) WHERE rn = 1 AND live)
"""

DQ_UNIQUE_KEYS = f"""WITH {DECODED}, {EXPORT},
vals AS (
  SELECT table_name, 'id' AS column_name, CAST({_id('record', 'id')} AS VARCHAR) AS value FROM ex
  UNION ALL
  SELECT table_name, 'email', {_text('record', 'email')} FROM ex WHERE table_name = 'customers')
SELECT table_name, column_name, value, count(*) AS rows FROM vals WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DQ_ORPHANS = f"""WITH {DECODED}, {EXPORT}
SELECT 'accounts' AS table_name, a.id, {_id('a.record', 'customer_id')} AS parent_id
FROM ex a WHERE a.table_name = 'accounts' AND {_id('a.record', 'customer_id')} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ex c WHERE c.table_name = 'customers'
                  AND c.id = {_id('a.record', 'customer_id')})
UNION ALL
SELECT 'transactions', t.id, {_id('t.record', 'account_id')}
FROM ex t WHERE t.table_name = 'transactions' AND {_id('t.record', 'account_id')} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ex c WHERE c.table_name = 'accounts'
                  AND c.id = {_id('t.record', 'account_id')})
"""


def _rule(table: str, name: str, broken: str) -> str:
    return f"SELECT '{table}' AS table_name, id, '{name}' AS rule FROM ex WHERE table_name = '{table}' AND ({broken})"


DQ_PREDICATES = f"""WITH {DECODED}, {EXPORT}
{_rule('customers', 'first_name_length', f"length({_text('record', 'first_name')}) > 100")}
UNION ALL {_rule('customers', 'last_name_length', f"length({_text('record', 'last_name')}) > 100")}
UNION ALL {_rule('customers', 'email_length', f"length({_text('record', 'email')}) > 255")}
UNION ALL {_rule('accounts', 'balance_nonnegative', f"TRY_CAST({_text('record', 'balance')} AS DOUBLE) < 0")}
UNION ALL {_rule('accounts', 'account_type_length', f"length({_text('record', 'account_type')}) > 50")}
UNION ALL {_rule('accounts', 'currency_length', f"length({_text('record', 'currency')}) <> 3")}
UNION ALL {_rule('transactions', 'amount_positive', f"TRY_CAST({_text('record', 'amount')} AS DOUBLE) <= 0")}
UNION ALL {_rule('transactions', 'txn_type_length', f"length({_text('record', 'txn_type')}) > 50")}
UNION ALL {_rule('transactions', 'status_length', f"length({_text('record', 'status')}) > 20")}
"""


def _fill(table: str, member: str, value: str) -> str:
    return (f"SELECT '{table}' AS table_name, id, '{member}' AS column_name, '{value}' AS value "
            f"FROM ex WHERE table_name = '{table}' AND NOT json_exists(record, '$.{member}')")


APPLY_DEFAULTS = f"""WITH {DECODED}, {EXPORT}
{_fill('accounts', 'balance', '0')}
UNION ALL {_fill('accounts', 'currency', 'USD')}
UNION ALL {_fill('transactions', 'status', 'COMPLETED')}
UNION ALL {_fill('customers', 'created_at', '2025-01-01T00:00:00Z')}
UNION ALL {_fill('accounts', 'created_at', '2025-01-01T00:00:00Z')}
UNION ALL {_fill('transactions', 'created_at', '2025-01-01T00:00:00Z')}
"""

CASCADE_DELETE = f"""WITH {DECODED}, {staged()},
gone AS (
  SELECT DISTINCT id FROM (
    SELECT coalesce(CAST(json_extract_string(key, '$.id') AS BIGINT), {_id('after', 'id')},
                    {_id('env', 'before.id')}) AS id FROM a
    WHERE table_name = 'customers' AND op = 'd' AND msg_ts < {RUN_TS}) WHERE id IS NOT NULL),
accts AS (SELECT DISTINCT CAST(account_id AS BIGINT) AS id FROM stg_a
          WHERE CAST(customer_id AS BIGINT) IN (SELECT id FROM gone)),
txns AS (SELECT DISTINCT CAST(transaction_id AS BIGINT) AS id FROM fact
         WHERE CAST(account_id AS BIGINT) IN (SELECT id FROM accts))
SELECT 'customers' AS table_name, id FROM gone
UNION ALL SELECT 'accounts', id FROM accts
UNION ALL SELECT 'transactions', id FROM txns
"""

DQ_ACCEPTED_VALUES = f"""WITH {DECODED}, {staged()}
SELECT transaction_type, count(*) AS rows FROM fact
WHERE transaction_type NOT IN ('DEPOSIT', 'WITHDRAWAL') GROUP BY 1
"""


def _nulls(table: str, source: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) AS rows FROM {source}" for c in cols)


DQ_NOT_NULL = f"""WITH {DECODED}, {staged()}, {_versions('customers', '_c')}, {_versions('accounts', '_a')}
{_nulls('stg_customers', 'stg_c', ['first_name', 'last_name', 'email'])}
UNION ALL {_nulls('stg_accounts', 'stg_a', ['customer_id', 'account_type', 'balance', 'currency'])}
UNION ALL {_nulls('stg_transactions', 'stg_t', ['account_id', 'transaction_type', 'amount', 'status'])}
UNION ALL {_nulls('dim_customers', 'ver_c', ['customer_id'])}
UNION ALL {_nulls('dim_accounts', 'ver_a', ['account_id'])}
UNION ALL {_nulls('fact_transactions', 'fact', ['transaction_type'])}
"""

DQ_STALE_CURRENCY = f"""WITH {DECODED}, {staged()}, {_versions('accounts')}
SELECT v.account_id, v.currency AS stored_currency, s.currency AS current_currency, v.valid_from
FROM ver v JOIN stg_a s ON s.account_id = v.account_id
WHERE v.valid_to IS NULL AND v.currency IS DISTINCT FROM s.currency
"""

QUERIES = {
    "dq_stale_currency": DQ_STALE_CURRENCY,
    "stg_customers": STG_CUSTOMERS,
    "stg_accounts": STG_ACCOUNTS,
    "stg_transactions": STG_TRANSACTIONS,
    "fact_transactions": FACT_TRANSACTIONS,
    "customers_snapshot": CUSTOMERS_SNAPSHOT,
    "accounts_snapshot": ACCOUNTS_SNAPSHOT,
    "dim_customers": DIM_CUSTOMERS,
    "dim_accounts": DIM_ACCOUNTS,
    "dim_accounts_slim": DIM_ACCOUNTS_SLIM,
    "account_state_asof": ACCOUNT_STATE_ASOF,
    "scd2_integrity": SCD2_INTEGRITY,
    "txn_owner_asof": TXN_OWNER_ASOF,
    "account_daily_flows": ACCOUNT_DAILY_FLOWS,
    "dq_unique_keys": DQ_UNIQUE_KEYS,
    "dq_orphans": DQ_ORPHANS,
    "dq_predicates": DQ_PREDICATES,
    "apply_defaults": APPLY_DEFAULTS,
    "cascade_delete": CASCADE_DELETE,
    "dq_accepted_values": DQ_ACCEPTED_VALUES,
    "dq_not_null": DQ_NOT_NULL,
}

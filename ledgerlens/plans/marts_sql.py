"""DuckDB SQL stating what the staging models and marts return, over the raw
tables registered as views under their own names.

It reaches the same results by a different route than the Spark plans:
as-of state and daily sums come from correlated aggregates per account and
day instead of a union and running windows. Tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from ledgerlens.options import REPORTING_AS_OF, SPINE_START

_INSTANT_TEXT = (
    r"^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?$"
)


def _instant(col: str) -> str:
    """Strict instant text to a UTC timestamp, NULL when unreadable."""
    t = rf"regexp_replace(CAST({col} AS VARCHAR), '^\s+|\s+$', '', 'g')"
    local = rf"try_cast(regexp_extract({t}, '^(\d{{4}}-\d{{2}}-\d{{2}})[ T]', 1) || ' ' || " \
            rf"regexp_extract({t}, '[ T](\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?)', 1) AS TIMESTAMP)"
    offset = (
        rf"CASE WHEN regexp_matches({t}, '[+-]\d{{2}}:\d{{2}}$') THEN "
        rf"(CASE WHEN regexp_extract({t}, '([+-])\d{{2}}:\d{{2}}$', 1) = '-' THEN -1 ELSE 1 END) * "
        rf"(CAST(regexp_extract({t}, '[+-](\d{{2}}):\d{{2}}$', 1) AS INTEGER) * 60 + "
        rf"CAST(regexp_extract({t}, '[+-]\d{{2}}:(\d{{2}})$', 1) AS INTEGER)) ELSE 0 END"
    )
    return rf"CASE WHEN regexp_matches({t}, '{_INSTANT_TEXT}') THEN {local} - ({offset}) * INTERVAL 1 MINUTE END"


STAGING_CTES = f"""
stg_created AS (
    SELECT CAST(account_id_hashed AS VARCHAR) AS account_id,
           CAST(user_id_hashed AS VARCHAR) AS user_id,
           coalesce(CAST(account_type AS VARCHAR), 'unassigned') AS account_type,
           timezone('UTC', CAST(created_ts AS TIMESTAMPTZ)) AS created_at
    FROM account_created
),
stg_closed AS (
    SELECT account_id, closed_at FROM (
        SELECT CAST(account_id_hashed AS VARCHAR) AS account_id,
               {_instant('closed_ts')} AS closed_at,
               row_number() OVER (PARTITION BY account_id_hashed, closed_ts) AS copy
        FROM account_closed
    ) WHERE copy = 1
),
stg_reopened AS (
    SELECT CAST(account_id_hashed AS VARCHAR) AS account_id, {_instant('reopened_ts')} AS reopened_at
    FROM account_reopened
),
stg_tx AS (
    SELECT md5(coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
               coalesce(CAST(account_id_hashed AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS account_transaction_id,
           CAST(account_id_hashed AS VARCHAR) AS account_id,
           CAST(transactions_num AS BIGINT) AS number_of_transactions,
           CAST(date AS DATE) AS transaction_date
    FROM account_transactions
)"""

STG_ACCOUNT_CREATED_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_created"
STG_ACCOUNT_CLOSED_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_closed"
STG_ACCOUNT_REOPENED_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_reopened"
STG_ACCOUNT_TRANSACTIONS_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg_tx"

DIM_ACCOUNTS_CTE = """
dim_accounts AS (
    SELECT g.account_id, g.user_id, g.account_type, g.created_at AS account_created_at,
           (SELECT max(c.closed_at) FROM stg_closed c WHERE c.account_id = g.account_id) AS account_last_closed_at,
           (SELECT max(r.reopened_at) FROM stg_reopened r WHERE r.account_id = g.account_id) AS account_last_reopened_at,
           (SELECT max(t.transaction_date) FROM stg_tx t WHERE t.account_id = g.account_id) AS account_last_transaction_date,
           CAST((SELECT sum(t.number_of_transactions) FROM stg_tx t WHERE t.account_id = g.account_id)
                * g.k
                * greatest(1, (SELECT count(*) FROM stg_closed c WHERE c.account_id = g.account_id))
                * greatest(1, (SELECT count(*) FROM stg_reopened r WHERE r.account_id = g.account_id)) AS BIGINT)
               AS total_account_transactions
    FROM (SELECT account_id, user_id, account_type, created_at, count(*) AS k FROM stg_created GROUP BY ALL) g
),
dim_accounts_flagged AS (
    SELECT *, coalesce(account_last_closed_at IS NULL OR account_last_reopened_at > account_last_closed_at, false)
              AS is_account_open
    FROM dim_accounts
)"""

DIM_ACCOUNTS_SQL = f"WITH {STAGING_CTES}, {DIM_ACCOUNTS_CTE} SELECT * FROM dim_accounts_flagged"


def snapshot_ctes(as_of: dt.date = REPORTING_AS_OF, preceding: int = 7) -> str:
    last = as_of - dt.timedelta(days=1)
    return f"""
groups AS (SELECT account_id, created_at, count(*) AS k FROM stg_created GROUP BY ALL),
spine_days AS (
    SELECT account_id, created_at, k, CAST(unnest(
        CASE WHEN created_at IS NOT NULL AND CAST(created_at AS DATE) <= DATE '{last}'
             THEN generate_series(greatest(CAST(created_at AS DATE), DATE '{SPINE_START}'), DATE '{last}', INTERVAL 1 DAY)
             ELSE [NULL] END) AS DATE) AS date_day
    FROM groups
),
closure_days AS (
    SELECT account_id, CAST(closed_at AS DATE) AS day, count(*) AS n, max(closed_at) AS last_at
    FROM stg_closed WHERE account_id IS NOT NULL AND closed_at IS NOT NULL GROUP BY ALL
),
reopen_days AS (
    SELECT account_id, CAST(reopened_at AS DATE) AS day, count(*) AS n, max(reopened_at) AS last_at
    FROM stg_reopened WHERE account_id IS NOT NULL AND reopened_at IS NOT NULL GROUP BY ALL
),
tx_days AS (
    SELECT account_id, transaction_date AS day, sum(number_of_transactions) AS s
    FROM stg_tx WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
),
measured AS (
    SELECT d.*,
        (SELECT max(c.last_at) FROM closure_days c WHERE c.account_id = d.account_id AND c.day <= d.date_day) AS last_closed,
        (SELECT coalesce(sum(c.n), 0) FROM closure_days c WHERE c.account_id = d.account_id AND c.day <= d.date_day) AS n_closed,
        (SELECT max(r.last_at) FROM reopen_days r WHERE r.account_id = d.account_id AND r.day <= d.date_day) AS last_reopened,
        (SELECT coalesce(sum(r.n), 0) FROM reopen_days r WHERE r.account_id = d.account_id AND r.day <= d.date_day) AS n_reopened,
        (SELECT t.s FROM tx_days t WHERE t.account_id = d.account_id AND t.day = d.date_day) AS s
    FROM spine_days d WHERE d.account_id IS NOT NULL
),
windowed AS (
    SELECT date_day, account_id, created_at, last_closed, last_reopened,
           CAST(s * k * greatest(1, n_closed) * greatest(1, n_reopened) AS BIGINT) AS daily
    FROM measured
),
summed AS (
    SELECT *,
        CAST(sum(daily) OVER (PARTITION BY account_id ORDER BY date_day NULLS FIRST, created_at NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS to_date,
        CAST(sum(daily) OVER (PARTITION BY account_id ORDER BY date_day NULLS FIRST, created_at NULLS FIRST
             ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW) AS BIGINT) AS last_7
    FROM windowed
),
snapshot AS (
    SELECT s.date_day, s.account_id, o.user_id, s.created_at AS account_created_at,
           s.last_closed AS account_last_closed_at, s.last_reopened AS account_last_reopened_at,
           s.daily AS number_of_transactions, s.to_date AS number_of_account_transactions_to_date,
           s.last_7 AS number_of_account_transactions_last_7_days,
           coalesce(s.last_closed IS NULL OR s.last_reopened > s.last_closed, false) AS is_account_open,
           s.last_7 IS NOT NULL AS is_account_active_last_7_days
    FROM summed s JOIN stg_created o ON o.account_id = s.account_id
    UNION ALL
    SELECT DISTINCT date_day, NULL, NULL, created_at, NULL, NULL, NULL, NULL, NULL, true, false
    FROM spine_days WHERE account_id IS NULL
)"""


FCT_ACCOUNTS_SNAPSHOT_DAY_SQL = f"WITH {STAGING_CTES}, {snapshot_ctes()} SELECT * FROM snapshot"

DIM_USERS_CTE = """
latest_rows AS (
    SELECT * FROM snapshot
    QUALIFY row_number() OVER (PARTITION BY user_id, account_id
                               ORDER BY date_day DESC NULLS LAST, account_created_at DESC NULLS LAST) = 1
),
user_counts AS (
    SELECT user_id,
           count(DISTINCT account_id) AS total_accounts_opened,
           count(DISTINCT CASE WHEN is_account_open THEN account_id END) AS total_open_accounts,
           count(DISTINCT CASE WHEN is_account_active_last_7_days THEN account_id END) AS total_active_accounts_last_7_days
    FROM latest_rows GROUP BY user_id
),
dim_users AS (
    SELECT f.user_id, f.first_account_created_at,
           CAST(c.total_accounts_opened AS BIGINT) AS total_accounts_opened,
           CAST(c.total_open_accounts AS BIGINT) AS total_open_accounts,
           CAST(c.total_active_accounts_last_7_days AS BIGINT) AS total_active_accounts_last_7_days
    FROM (SELECT user_id, min(created_at) AS first_account_created_at FROM stg_created GROUP BY user_id) f
    LEFT JOIN user_counts c ON c.user_id = f.user_id
)"""

DIM_USERS_SQL = f"WITH {STAGING_CTES}, {snapshot_ctes()}, {DIM_USERS_CTE} SELECT * FROM dim_users"

ACCOUNTS_DAILY_SQL = f"""WITH {STAGING_CTES}, {DIM_ACCOUNTS_CTE}, {snapshot_ctes()}, {DIM_USERS_CTE}
SELECT s.date_day, a.account_type, s.account_id, s.user_id, u.first_account_created_at AS user_first_account_created_at,
       s.account_created_at, s.account_last_closed_at, s.account_last_reopened_at, s.number_of_transactions,
       s.number_of_account_transactions_to_date, s.number_of_account_transactions_last_7_days,
       s.is_account_open, s.is_account_active_last_7_days
FROM snapshot s
LEFT JOIN dim_accounts a ON a.account_id = s.account_id
LEFT JOIN dim_users u ON u.user_id = s.user_id"""

# Reference SQL per query name.
MART_QUERIES_SQL = {
    "stg_account_created": STG_ACCOUNT_CREATED_SQL,
    "stg_account_closed": STG_ACCOUNT_CLOSED_SQL,
    "stg_account_reopened": STG_ACCOUNT_REOPENED_SQL,
    "stg_account_transactions": STG_ACCOUNT_TRANSACTIONS_SQL,
    "dim_accounts": DIM_ACCOUNTS_SQL,
    "fct_accounts_snapshot_day": FCT_ACCOUNTS_SNAPSHOT_DAY_SQL,
    "dim_users": DIM_USERS_SQL,
    "accounts_daily": ACCOUNTS_DAILY_SQL,
}

"""Reference SQL for the queries, in DuckDB's dialect.

Each constant states, over the seven raw tables registered as views under
their own names, what the query of the same name returns.  The tests run
them on DuckDB and compare the Spark results with them as bags of rows.
They are an independent statement of the rules, written plainly with
window functions and joins; they are not how the library computes.
"""

from __future__ import annotations

# Typed projections of the raw tables.
_STAGING = """
stage_policies AS (
    SELECT policy_id, insured_id, product_id, status,
           CAST(effective_date AS DATE) AS effective_date,
           CAST(expiry_date AS DATE) AS expiry_date,
           CAST(updated_at AS TIMESTAMP) AS updated_at
    FROM policies),
stage_status_history AS (
    SELECT policy_id, status, CAST(start_date AS DATE) AS start_date,
           CAST(end_date AS DATE) AS end_date, CAST(updated_at AS TIMESTAMP) AS updated_at
    FROM policy_status_history),
stage_insureds AS (
    SELECT insured_id, name, gender, CAST(birth_date AS DATE) AS birth_date, region FROM insureds),
stage_products AS (
    SELECT product_id, product_name, renewal_flag FROM products),
stage_coverages AS (
    SELECT policy_id, coverage_id, coverage_type, "limit" AS coverage_limit, deductible FROM coverages),
stage_premiums AS (
    SELECT premium_id, policy_id, amount, CAST(payment_date AS DATE) AS payment_date,
           payment_method, CAST("year" AS INTEGER) AS active_year
    FROM premiums),
stage_claims AS (
    SELECT claim_id, policy_id, claim_amount, CAST(claim_date AS DATE) AS claim_date,
           claim_type, status AS claim_status
    FROM claims)"""


_PERIODS = """
status_periods AS (
    SELECT policy_id, status AS policy_status, start_date,
           lead(start_date) OVER (
               PARTITION BY policy_id
               ORDER BY start_date ASC NULLS LAST, updated_at ASC NULLS LAST,
                        status ASC NULLS LAST, end_date ASC NULLS LAST) - 1 AS end_date,
           updated_at
    FROM stage_status_history)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


STAGE_POLICIES = _with(_STAGING) + "SELECT * FROM stage_policies"
STAGE_STATUS_HISTORY = _with(_STAGING) + "SELECT * FROM stage_status_history"
STAGE_INSUREDS = _with(_STAGING) + "SELECT * FROM stage_insureds"
STAGE_PRODUCTS = _with(_STAGING) + "SELECT * FROM stage_products"
STAGE_COVERAGES = _with(_STAGING) + "SELECT * FROM stage_coverages"
STAGE_PREMIUMS = _with(_STAGING) + "SELECT * FROM stage_premiums"
STAGE_CLAIMS = _with(_STAGING) + "SELECT * FROM stage_claims"

STATUS_PERIODS = _with(_STAGING, _PERIODS) + "SELECT * FROM status_periods"


PRODUCT_DIMENSION = _with(_STAGING) + "SELECT DISTINCT product_id, product_name, renewal_flag FROM stage_products"

COVERAGE_DIMENSION = _with(_STAGING) + """
SELECT DISTINCT coverage_id, coverage_type, coverage_limit, deductible AS coverage_deductible
FROM stage_coverages"""


_TRANSITIONS = """
chained AS (
    SELECT policy_id, status, start_date,
           lag(status) OVER w AS from_status, row_number() OVER w AS rn
    FROM stage_status_history
    WINDOW w AS (PARTITION BY policy_id
                 ORDER BY start_date ASC NULLS LAST, updated_at ASC NULLS LAST,
                          status ASC NULLS LAST, end_date ASC NULLS LAST)),
status_transitions AS (
    SELECT policy_id, from_status, status AS to_status, start_date AS transition_date
    FROM chained WHERE rn > 1)"""


_BILLING = """
clipped AS (
    SELECT policy_id, greatest(start_date, DATE '2023-01-01') AS s,
           least(coalesce(end_date, DATE '2025-12-31'), DATE '2025-12-31') AS e
    FROM status_periods
    WHERE policy_status = 'active' AND start_date IS NOT NULL),
billing_calendar AS (
    SELECT DISTINCT policy_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
    FROM (SELECT policy_id,
                 unnest(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP),
                                        CAST(date_trunc('month', e) AS TIMESTAMP),
                                        INTERVAL 1 MONTH)) AS m
          FROM clipped WHERE e >= s))"""

_PRODUCT_YEAR_PREMIUM = """
product_year_premium AS (
    SELECT pol.product_id, pr.active_year AS year, CAST(sum(pr.amount) AS BIGINT) AS total_premium
    FROM stage_premiums pr JOIN stage_policies pol ON pr.policy_id = pol.policy_id
    GROUP BY 1, 2)"""

STATUS_TRANSITIONS = _with(_STAGING, _TRANSITIONS) + "SELECT * FROM status_transitions"

MONTHLY_STATUS_FLOWS = _with(_STAGING, _TRANSITIONS) + """
SELECT CAST(year(transition_date) AS INTEGER) AS year, CAST(month(transition_date) AS INTEGER) AS month,
       from_status, to_status, CAST(count(*) AS BIGINT) AS transitions
FROM status_transitions GROUP BY 1, 2, 3, 4"""

STATUS_AS_OF = _with(_STAGING, _PERIODS) + """
SELECT policy_id, policy_status, start_date, end_date, updated_at FROM status_periods
WHERE start_date <= current_date AND (end_date IS NULL OR current_date <= end_date)"""

STATUS_KNOWN_AT = _with(_STAGING) + """
SELECT policy_id, status AS policy_status, start_date, end_date, updated_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY policy_id
        ORDER BY updated_at DESC NULLS LAST, start_date DESC NULLS LAST,
                 status DESC NULLS LAST, end_date DESC NULLS LAST) AS rn
    FROM stage_status_history WHERE updated_at <= current_localtimestamp())
WHERE rn = 1"""


CLAIMS_OUTSIDE_TERM = _with(_STAGING) + """
SELECT c.claim_id, c.policy_id, c.claim_date, p.effective_date, p.expiry_date,
       CASE WHEN c.claim_date < p.effective_date THEN 'before' ELSE 'after' END AS position
FROM stage_claims c JOIN stage_policies p ON c.policy_id = p.policy_id
WHERE c.claim_date < p.effective_date OR c.claim_date > p.expiry_date"""

COHORT_LOSS_RATIO = _with(_STAGING) + """
, pp AS (SELECT policy_id, sum(amount) AS s FROM stage_premiums GROUP BY 1),
cc AS (SELECT policy_id, sum(claim_amount) AS s FROM stage_claims GROUP BY 1),
totals AS (
    SELECT p.product_id, CAST(year(p.effective_date) AS INTEGER) AS issue_year,
           CAST(count(DISTINCT p.policy_id) AS BIGINT) AS policy_count,
           CAST(sum(coalesce(pp.s, 0)) AS BIGINT) AS total_premium,
           CAST(sum(coalesce(cc.s, 0)) AS DOUBLE) AS total_claim
    FROM stage_policies p
    LEFT JOIN pp ON p.policy_id = pp.policy_id
    LEFT JOIN cc ON p.policy_id = cc.policy_id
    GROUP BY 1, 2)
SELECT *, total_claim / nullif(total_premium, 0) AS loss_ratio FROM totals"""

PRODUCT_YEAR_PREMIUM = _with(_STAGING, _PRODUCT_YEAR_PREMIUM) + "SELECT * FROM product_year_premium"

PRODUCT_YEAR_LOSS_RATIO = _with(_STAGING, _PRODUCT_YEAR_PREMIUM) + """
, cl AS (
    SELECT pol.product_id, CAST(year(c.claim_date) AS INTEGER) AS year, sum(c.claim_amount) AS total_claim
    FROM stage_claims c JOIN stage_policies pol ON c.policy_id = pol.policy_id GROUP BY 1, 2),
rows_ AS (
    SELECT r.product_id, r.year, r.total_premium,
           CAST(coalesce(cl.total_claim, 0) AS DOUBLE) AS total_claim
    FROM product_year_premium r
    LEFT JOIN cl ON r.product_id = cl.product_id AND r.year = cl.year
    WHERE r.total_premium <> 0)
SELECT *, total_claim / total_premium AS loss_ratio,
       (total_claim / total_premium BETWEEN 0.85 AND 1.05) AS in_band
FROM rows_"""

EXPAND_COVERAGE_TEMPLATES = _with(_STAGING) + """
, catalogue AS (
    SELECT DISTINCT p.product_id, c.coverage_id
    FROM stage_coverages c JOIN stage_policies p ON c.policy_id = p.policy_id
    WHERE p.product_id IS NOT NULL AND c.coverage_id IS NOT NULL)
SELECT p.policy_id, p.product_id, k.coverage_id
FROM stage_policies p JOIN catalogue k ON p.product_id = k.product_id"""

BILLING_CALENDAR = _with(_STAGING, _PERIODS, _BILLING) + "SELECT * FROM billing_calendar"

MONTHLY_IN_FORCE = _with(_STAGING, _PERIODS, _BILLING) + """
SELECT year, month, CAST(count(DISTINCT policy_id) AS BIGINT) AS policy_count
FROM billing_calendar GROUP BY 1, 2"""

MISSING_PREMIUM_MONTHS = _with(_STAGING, _PERIODS, _BILLING) + """
SELECT b.policy_id, b.year, b.month FROM billing_calendar b
WHERE NOT EXISTS (
    SELECT 1 FROM stage_premiums p
    WHERE p.policy_id = b.policy_id AND p.payment_date IS NOT NULL
      AND year(p.payment_date) = b.year AND month(p.payment_date) = b.month)"""


# Data checks: the staging columns declared not-null and unique, and the accepted values.
_NOT_NULL_COLUMNS = {
    "stage_policies": ["policy_id", "insured_id", "product_id", "status", "effective_date", "expiry_date", "updated_at"],
    "stage_status_history": ["policy_id", "status", "start_date", "updated_at"],
    "stage_insureds": ["insured_id", "name", "gender", "birth_date", "region"],
    "stage_products": ["product_id", "product_name", "renewal_flag"],
    "stage_coverages": ["policy_id", "coverage_id", "coverage_type", "coverage_limit", "deductible"],
    "stage_premiums": ["premium_id", "policy_id", "amount", "payment_date", "payment_method", "active_year"],
    "stage_claims": ["claim_id", "policy_id", "claim_amount", "claim_date", "claim_type", "claim_status"],
}
_UNIQUE_COLUMNS = [
    ("stage_policies", "policy_id"),
    ("stage_insureds", "insured_id"),
    ("stage_products", "product_id"),
    ("stage_premiums", "premium_id"),
    ("stage_claims", "claim_id"),
]
_STATUSES = "('active', 'cancelled', 'expired', 'pending')"
_GENDERS = "('M', 'F', 'Other')"

CHECK_NOT_NULL = _with(_STAGING) + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows FROM {rel}"
    for rel, cols in _NOT_NULL_COLUMNS.items()
    for col in cols
)

CHECK_UNIQUE = _with(_STAGING) + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {rel} WHERE {col} IS NOT NULL "
    f"GROUP BY {col} HAVING count(*) > 1"
    for rel, col in _UNIQUE_COLUMNS
)

CHECK_ACCEPTED_VALUES = _with(_STAGING) + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, {col} AS value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {rel} WHERE {col} NOT IN {values} GROUP BY {col}"
    for rel, col, values in (
        ("stage_policies", "status", _STATUSES),
        ("stage_status_history", "status", _STATUSES),
        ("stage_insureds", "gender", _GENDERS),
    )
)

CHECK_UNIQUE_COMBINATION = _with(_STAGING) + """
SELECT policy_id, coverage_id, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_coverages GROUP BY 1, 2 HAVING count(*) > 1"""

CHECK_RELATIONSHIPS = _with(_STAGING) + """
SELECT 'stage_premiums' AS relation, premium_id AS child_id, policy_id FROM stage_premiums c
WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stage_policies p WHERE p.policy_id = c.policy_id)
UNION ALL
SELECT 'stage_claims', claim_id, policy_id FROM stage_claims c
WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stage_policies p WHERE p.policy_id = c.policy_id)"""


CHECK_EXPIRY_AFTER_EFFECTIVE = _with(_STAGING) + "SELECT * FROM stage_policies WHERE expiry_date < effective_date"

CHECK_UPDATED_AFTER_EFFECTIVE = _with(_STAGING) + """
SELECT * FROM stage_policies WHERE updated_at < CAST(effective_date AS TIMESTAMP)"""

# The six links of the book: child table, child column, parent table, parent column.
_LINKS = [
    ("policies", "insured_id", "insureds", "insured_id"),
    ("policies", "product_id", "products", "product_id"),
    ("policy_status_history", "policy_id", "policies", "policy_id"),
    ("coverages", "policy_id", "policies", "policy_id"),
    ("premiums", "policy_id", "policies", "policy_id"),
    ("claims", "policy_id", "policies", "policy_id"),
]

UNLINKED_REFERENCES = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS orphan_values,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_rows
FROM (SELECT {col} AS k FROM {child})"""
    for child, col, parent, pcol in _LINKS
)

# Raw tables with their first column.
_FIRST_COLUMNS = [
    ("products", "product_id"),
    ("insureds", "insured_id"),
    ("policies", "policy_id"),
    ("policy_status_history", "policy_id"),
    ("coverages", "policy_id"),
    ("premiums", "premium_id"),
    ("claims", "claim_id"),
]

DUPLICATE_ROW_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(DISTINCT {k}) FROM {t}) AS BIGINT) AS key_values,
       CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS BIGINT)
           AS repeated_key_values"""
    for t, k in _FIRST_COLUMNS
)


_RAW_RELATIONS = ["products", "insureds", "policies", "policy_status_history", "coverages", "premiums", "claims"]


def _count_rows(names: list[str], key: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS {key}, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in names
    )


RAW_LOAD = _count_rows(_RAW_RELATIONS, "table_name")


CSV_INGEST = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS matches FROM {n}"
    for n in _RAW_RELATIONS
)


PREMIUMS_UPSERT = _with(_STAGING) + "SELECT DISTINCT * FROM stage_premiums"


PREMIUMS_STREAM_POLICY_MONTH = """
SELECT policy_id, CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
       CAST(sum(amount) AS BIGINT) AS premium_total, CAST(count(*) AS BIGINT) AS payment_count
FROM premiums GROUP BY 1, 2, 3"""

STATUS_PERIODS_MERGE = STATUS_PERIODS

POLICY_SNAPSHOT = _with(_STAGING) + """
, versions AS (SELECT DISTINCT * FROM stage_policies WHERE updated_at IS NOT NULL),
times AS (
    SELECT policy_id, updated_at,
           lead(updated_at) OVER (PARTITION BY policy_id ORDER BY updated_at) AS valid_to
    FROM (SELECT DISTINCT policy_id, updated_at FROM versions))
SELECT v.policy_id, v.insured_id, v.product_id, v.status, v.effective_date, v.expiry_date, v.updated_at,
       v.updated_at AS valid_from, t.valid_to
FROM versions v JOIN times t ON v.policy_id = t.policy_id AND v.updated_at = t.updated_at"""


COVERAGE_UNITS_IN_FORCE = _with(_STAGING, _PERIODS, _BILLING) + """
, cover AS (
    SELECT policy_id, count(*) AS n, sum(coverage_limit) AS s FROM stage_coverages
    WHERE coverage_id IS NOT NULL GROUP BY 1),
products_ AS (SELECT DISTINCT policy_id, product_id FROM stage_policies)
SELECT b.year, b.month, p.product_id,
       CAST(count(DISTINCT b.policy_id) AS BIGINT) AS policies_in_force,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS coverage_rows,
       CAST(sum(c.s) AS BIGINT) AS sum_insured
FROM billing_calendar b JOIN products_ p ON b.policy_id = p.policy_id
LEFT JOIN cover c ON b.policy_id = c.policy_id
GROUP BY 1, 2, 3"""



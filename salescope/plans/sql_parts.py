"""Pieces of DuckDB SQL (over views named after the tables) from which the query modules
state what their queries return. The statements restate the queries independently, to
test them; the queries never run SQL."""

from __future__ import annotations

from salescope.functions.parsing import MISSING_TOKENS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def nm(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def read_amount_sql(c: str) -> str:
    """The decimal a text cell reads as, or NULL."""
    return f"TRY_CAST(trim({nm(c)}) AS DECIMAL(28,6))"


def amount_sql(c: str) -> str:
    return f"COALESCE({read_amount_sql(c)}, 0::DECIMAL(28,6))"


_DATE = nm("Invoice_Date")
INVOICE_TS_SQL = f"""CASE
  WHEN ({_DATE}) LIKE '%/%' THEN CASE WHEN regexp_full_match({_DATE}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?')
       THEN try_strptime({_DATE}, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) END
  WHEN regexp_full_match({_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
       THEN try_strptime({_DATE}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END"""


def invoice_ledger_sql(amount_column: str = "Unit_Price", product_column: str = "SKU_ID", more: str = "Payment_Terms") -> str:
    return f"""SELECT * FROM (SELECT ({INVOICE_TS_SQL})::TIMESTAMP AS ts, {nm('Customer_ID')} AS customer,
  {nm(product_column)} AS product, {amount_sql(amount_column)} AS amount, Invoice_ID, Quantity, Upload_ID,
  {nm('Product_Category')} AS category, {more}
  FROM invoice_uploads) WHERE ts IS NOT NULL"""


CLEAN_INVOICE_LEDGER_SQL = f"""SELECT ts, customer, product, amount, Invoice_ID, Quantity, Upload_ID
FROM ({invoice_ledger_sql()})"""


def profile_sql(ledger: str) -> str:
    return f"""WITH ledger AS ({ledger}),
snap AS (SELECT max(ts) + INTERVAL 1 DAY AS s FROM ledger),
c AS (SELECT customer, max(ts) AS last_ts, count(*) AS n, sum(amount) AS ltv FROM ledger
      WHERE customer IS NOT NULL GROUP BY customer),
r AS (SELECT c.*, (epoch_us(s) - epoch_us(last_ts)) // 86400000000 AS recency FROM c, snap),
profile AS (SELECT customer, recency::BIGINT AS recency_days, n::BIGINT AS frequency_count, ltv,
  ltv::DOUBLE AS total_ltv, ltv::DOUBLE / n AS avg_order_value,
  recency::DOUBLE / (max(recency) OVER ())::DOUBLE * 100.0 AS churn_risk_score FROM r)"""




def cross_sell_sql(ledger: str, n: int = 50) -> str:
    """WITH-clauses from a ledger to top, basket, cooc, bp (best partners), targets, opp."""
    return f"""WITH ledger AS ({ledger}),
top AS (SELECT (row_number() OVER (ORDER BY line_count DESC, product))::INTEGER AS rank, product, line_count FROM
        (SELECT product, count(*)::BIGINT AS line_count FROM ledger WHERE product IS NOT NULL GROUP BY product)
        ORDER BY line_count DESC, product LIMIT {n}),
basket AS (SELECT DISTINCT customer, product FROM ledger
           WHERE customer IS NOT NULL AND product IN (SELECT product FROM top)),
prods AS (SELECT DISTINCT product FROM basket),
pairs AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS n
          FROM basket x JOIN basket y USING (customer) GROUP BY 1, 2),
cooc AS (SELECT pa.product AS product_a, pb.product AS product_b, COALESCE(pairs.n, 0)::BIGINT AS shared_customers
         FROM prods pa CROSS JOIN prods pb
         LEFT JOIN pairs ON pairs.product_a = pa.product AND pairs.product_b = pb.product),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_a ORDER BY shared_customers DESC, product_b) AS k
           FROM cooc WHERE product_a <> product_b),
bp AS (SELECT r.product_a AS product, r.product_b AS partner, r.shared_customers, d.shared_customers AS buyers
       FROM ranked r JOIN cooc d ON d.product_a = r.product_a AND d.product_b = r.product_a WHERE r.k = 1),
targets AS (SELECT bp.product, bp.partner, b.customer FROM bp JOIN basket b ON b.product = bp.product
            WHERE NOT EXISTS (SELECT 1 FROM basket c WHERE c.customer = b.customer AND c.product = bp.partner)),
opp AS (SELECT product AS customer_bought, any_value(partner) AS likely_needs, count(*)::BIGINT AS missed_opportunities,
        array_to_string(list_slice(list(customer ORDER BY customer), 1, 3), ', ') AS target_customers
        FROM targets GROUP BY product)"""


def monthly_sql(ledger: str, keys: tuple[str, ...] = ()) -> str:
    """Gap-filled monthly revenue per key of a ledger, as a full statement."""
    k = "".join(f"{c}, " for c in keys)
    notnull = " AND ".join(["ts IS NOT NULL"] + [f"{c} IS NOT NULL" for c in keys])
    join = " AND ".join(["s.month = g.month"] + [f"s.{c} = g.{c}" for c in keys])
    gk = "".join(f"g.{c}, " for c in keys)
    group = f"GROUP BY {k.rstrip(', ')}" if keys else ""
    return f"""WITH ledger AS ({ledger}),
s AS (SELECT {k}date_trunc('month', ts)::DATE AS month, sum(amount) AS rev FROM ledger WHERE {notnull} GROUP BY ALL),
span AS (SELECT {k}min(month) AS lo, max(month) AS hi FROM s {group}),
g AS (SELECT {k}unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM span)
SELECT {gk}last_day(g.month) AS month_end, COALESCE(s.rev, 0)::DOUBLE AS revenue FROM g LEFT JOIN s ON {join}"""


def seasonal_sql(ledger: str, keys: tuple[str, ...] = ()) -> str:
    k = "".join(f"{c}, " for c in keys)
    notnull = " AND ".join(["TRUE"] + [f"{c} IS NOT NULL" for c in keys])
    return f"""SELECT {k}month(ts)::INTEGER AS month_num, monthname(min(ts)) AS month_name,
  sum(amount)::DOUBLE / count(*) AS avg_amount FROM ({ledger}) WHERE {notnull} GROUP BY ALL"""


def audit_sql(profile_with: str) -> str:
    """The three sections of the retention audit from a WITH clause defining ``profile``."""
    return profile_with + """
SELECT 'summary' AS section, NULL::INTEGER AS rank, NULL AS customer, NULL::DOUBLE AS total_ltv, NULL::BIGINT AS recency_days,
  NULL::DOUBLE AS churn_risk_score, NULL AS status, count(*)::BIGINT AS customer_count, COALESCE(sum(ltv), 0)::DOUBLE AS total_revenue,
  count(*) FILTER (WHERE churn_risk_score > 70)::BIGINT AS high_risk_count,
  COALESCE(sum(ltv) FILTER (WHERE churn_risk_score > 70), 0)::DOUBLE AS revenue_at_risk FROM profile
UNION ALL
SELECT * FROM (SELECT 'priority', (row_number() OVER (ORDER BY total_ltv DESC, recency_days DESC, customer))::INTEGER, customer, total_ltv,
  recency_days, NULL::DOUBLE, CASE WHEN churn_risk_score > 70 THEN '!!! FLAG !!!' ELSE 'Stable' END, NULL::BIGINT, NULL::DOUBLE, NULL::BIGINT, NULL::DOUBLE
  FROM profile ORDER BY total_ltv DESC, recency_days DESC, customer LIMIT 10)
UNION ALL
SELECT 'recovery', (row_number() OVER (ORDER BY total_ltv DESC, customer))::INTEGER, customer, total_ltv, recency_days, churn_risk_score,
  NULL, NULL::BIGINT, NULL::DOUBLE, NULL::BIGINT, NULL::DOUBLE FROM profile WHERE churn_risk_score > 70"""

"""DuckDB statements that state what the detection and report jobs return.

They run over views named after the tables and serve as independent checks
of the Spark plans in ``spendlens.plans.detection``.
"""

PARSED_PAYMENTS = r"""
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt
    FROM spend_transactions
)"""

LABELLED_PAYMENTS = (
    "WITH "
    + PARSED_PAYMENTS
    + r""",
stats AS (
    SELECT category, avg(amt) AS mu, stddev_samp(amt) AS sd FROM parsed GROUP BY category
),
scored AS (
    SELECT p.*,
           CASE WHEN s.sd > 0 AND p.amt IS NOT NULL THEN (p.amt - s.mu) / s.sd ELSE 0.0 END AS z_score
    FROM parsed p LEFT JOIN stats s ON p.category IS NOT DISTINCT FROM s.category
),
dup AS (
    SELECT *,
           lag(t) OVER (PARTITION BY vendor_name, amt ORDER BY t NULLS FIRST, transaction_id NULLS FIRST
                         , invoice_number NULLS FIRST, department NULLS FIRST, category NULLS FIRST, po_number NULLS FIRST, payment_method NULLS FIRST, anomaly_flag NULLS FIRST) AS prev_t
    FROM scored
),
labelled AS (
    SELECT *,
           CASE
             WHEN coalesce((epoch(t) - epoch(prev_t)) / 3600.0 <= 48, false) THEN 'DUPLICATE_INVOICE'
             WHEN coalesce(amt > 5000 AND po_number IS NULL, false) THEN 'POLICY_LIMIT_NO_PO'
             WHEN coalesce(amt > 10000 AND category = 'Uncategorized', false) THEN 'UNCATEGORIZED_HIGH_VALUE'
             WHEN coalesce(hour(t) BETWEEN 1 AND 4 AND payment_method = 'Employee Expense Reimbursement'
                           AND amt > 1000, false) THEN 'OFF_HOURS_HIGH_SPEND'
             WHEN z_score > 3 THEN 'STATISTICAL_OUTLIER'
             ELSE 'NORMAL'
           END AS spark_risk_flag
    FROM dup
)
"""
)

ANOMALY_COUNTS_SQL = LABELLED_PAYMENTS + """
SELECT spark_risk_flag, count(*)::BIGINT AS count FROM labelled GROUP BY spark_risk_flag
"""

DETECT_ANOMALIES_SQL = LABELLED_PAYMENTS + """
SELECT transaction_id, z_score, spark_risk_flag FROM labelled
"""

FLAGGED_TRANSACTIONS_SQL = LABELLED_PAYMENTS + """
SELECT transaction_id, invoice_number, t AS timestamp, vendor_name, department, category, amt AS amount,
       po_number, payment_method, z_score, spark_risk_flag
FROM labelled WHERE spark_risk_flag <> 'NORMAL'
"""

SPEND_KPIS_SQL = LABELLED_PAYMENTS + """
SELECT count(*)::BIGINT AS total_transactions,
       count_if(spark_risk_flag <> 'NORMAL')::BIGINT AS flagged_count,
       round(100.0 * count_if(spark_risk_flag <> 'NORMAL') / nullif(count(*), 0), 2) AS anomaly_rate_pct,
       round(sum(amt::DECIMAL(20,2)), 2)::DOUBLE AS total_spend
FROM labelled
"""

ANOMALY_BREAKDOWN_SQL = LABELLED_PAYMENTS + """
SELECT replace(spark_risk_flag, '_', ' ') AS anomaly_type, count(*)::BIGINT AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM labelled WHERE spark_risk_flag <> 'NORMAL' GROUP BY spark_risk_flag
"""

PLANTED_ANOMALY_RECALL_SQL = LABELLED_PAYMENTS + """
SELECT anomaly_flag, count(*)::BIGINT AS planted_rows,
       count_if(spark_risk_flag <> 'NORMAL')::BIGINT AS flagged_rows,
       count_if(spark_risk_flag = anomaly_flag)::BIGINT AS same_label_rows,
       count_if(spark_risk_flag <> 'NORMAL') / count(*) AS recall
FROM labelled GROUP BY anomaly_flag
"""

FLAG_NO_PO_SQL = """
SELECT transaction_id, amount, po_number,
       coalesce(NOT isnan(amount) AND amount > 5000 AND po_number IS NULL, false) AS no_po_violation
FROM spend_transactions
"""

FLAG_UNCATEGORIZED_SQL = """
SELECT transaction_id, category, amount,
       coalesce(NOT isnan(amount) AND amount > 10000 AND category = 'Uncategorized', false)
         AS high_uncategorized_violation
FROM spend_transactions
"""

FLAG_OFF_HOURS_SQL = "WITH " + PARSED_PAYMENTS + """
SELECT transaction_id, t AS event_time,
       coalesce(hour(t) BETWEEN 1 AND 4 AND payment_method = 'Employee Expense Reimbursement' AND amt > 1000, false)
         AS off_hours_violation
FROM parsed
"""

CATEGORY_STATS_SQL = "WITH " + PARSED_PAYMENTS + """
SELECT category, avg(amt) AS cat_avg_amount, stddev_samp(amt) AS cat_stddev_amount, count(*)::BIGINT AS tx_rows
FROM parsed GROUP BY category
"""

CATEGORY_ZSCORE_SQL = LABELLED_PAYMENTS + """
SELECT transaction_id, category, amount, z_score FROM scored
"""

DUPLICATE_INVOICES_SQL = r"""
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
    FROM spend_transactions
),
w AS (
    SELECT *, lag(t) OVER (PARTITION BY vendor_name, amount ORDER BY t NULLS FIRST, transaction_id NULLS FIRST) AS p
    FROM parsed
)
SELECT transaction_id, vendor_name, amount, t AS event_time, p AS prev_time,
       (epoch(t) - epoch(p)) / 3600.0 AS time_diff_hours,
       coalesce((epoch(t) - epoch(p)) / 3600.0 <= 48, false) AS is_duplicate_risk
FROM w
"""

DEPARTMENT_SPEND_SQL = """
SELECT department,
       round(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END::DECIMAL(20,2)), 2)::DOUBLE AS total_spend,
       round(avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END::DECIMAL(20,2)), 2)::DOUBLE AS avg_spend,
       count(transaction_id)::BIGINT AS tx_count
FROM spend_transactions GROUP BY department
"""

TOP_VENDORS_SQL = """
SELECT vendor_name AS vendor,
       round(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END::DECIMAL(20,2)), 2)::DOUBLE AS total_spend,
       count(*)::BIGINT AS tx_count
FROM spend_transactions GROUP BY vendor_name
ORDER BY total_spend DESC NULLS LAST, vendor ASC NULLS LAST LIMIT 10
"""

DATED = "WITH " + PARSED_PAYMENTS + """,
dated AS (SELECT *, date_trunc('month', t)::DATE AS month FROM parsed WHERE t IS NOT NULL AND department IS NOT NULL)
"""

MONTHLY_DEPARTMENT_SPEND_SQL = DATED + """
SELECT d.department, d.month, coalesce(round(sum(d.amt::DECIMAL(20,2)), 2)::DOUBLE, 0.0) AS total_spend,
       count(*)::BIGINT AS tx_count, any_value(b.monthly_limit) AS monthly_limit,
       coalesce(coalesce(round(sum(d.amt::DECIMAL(20,2)), 2)::DOUBLE, 0.0) > any_value(b.monthly_limit), false)
         AS over_budget
FROM dated d LEFT JOIN department_budgets b ON d.department = b.department
GROUP BY d.department, d.month
"""

DEPARTMENT_BUDGET_SQL = DATED + """,
run AS (
    SELECT *, round(coalesce(sum(amt::DECIMAL(20,2)) OVER (PARTITION BY department, month ORDER BY t, transaction_id
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 2)::DOUBLE AS spend_to_date
    FROM dated
)
SELECT r.transaction_id, r.department, r.month, r.spend_to_date, b.monthly_limit,
       coalesce(r.spend_to_date > b.monthly_limit, false) AS fired,
       CASE WHEN coalesce(r.spend_to_date > b.monthly_limit, false) THEN 20 ELSE 0 END AS points
FROM run r LEFT JOIN department_budgets b ON r.department = b.department
"""

DUPLICATE_CHAINS_SQL = r"""
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
    FROM spend_transactions
),
w AS (
    SELECT *, lag(t) OVER (PARTITION BY vendor_name, amount ORDER BY t, transaction_id NULLS FIRST) AS p
    FROM parsed WHERE t IS NOT NULL
),
s AS (
    SELECT *, CASE WHEN p IS NULL OR epoch(t) - epoch(p) > 48 * 3600 THEN 1 ELSE 0 END AS is_start FROM w
),
c AS (
    SELECT *, sum(is_start) OVER (PARTITION BY vendor_name, amount ORDER BY t, transaction_id NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM s
)
SELECT vendor_name, amount, min(t) AS first_time, max(t) AS last_time, count(*)::BIGINT AS chain_rows,
       (epoch(max(t)) - epoch(min(t))) / 3600.0 AS span_hours
FROM c GROUP BY vendor_name, amount, chain HAVING count(*) >= 2
"""

FLAGGED_PREVIEW_SQL = LABELLED_PAYMENTS + """
SELECT transaction_id, invoice_number, t AS timestamp, vendor_name, department, category, amt AS amount,
       po_number, payment_method, z_score, spark_risk_flag
FROM labelled WHERE spark_risk_flag <> 'NORMAL'
ORDER BY transaction_id NULLS FIRST, t NULLS FIRST, spark_risk_flag NULLS FIRST LIMIT 100
"""

VENDOR_RISK_PROFILE_SQL = LABELLED_PAYMENTS + """
SELECT vendor_name, count(*)::BIGINT AS tx_count, round(sum(amt::DECIMAL(20,2)), 2)::DOUBLE AS total_spend,
       count_if(spark_risk_flag <> 'NORMAL')::BIGINT AS flagged_count,
       count_if(spark_risk_flag = 'DUPLICATE_INVOICE')::BIGINT AS duplicate_count,
       count_if(spark_risk_flag = 'POLICY_LIMIT_NO_PO')::BIGINT AS no_po_count,
       EXISTS (SELECT 1 FROM restricted_vendors r WHERE contains(lower(vendor_name), lower(r.vendor_pattern)))
         AS restricted
FROM labelled WHERE vendor_name IS NOT NULL GROUP BY vendor_name
"""

VENDOR_DUPLICATE_EXPOSURE_SQL = LABELLED_PAYMENTS + """
SELECT vendor_name, count(*)::BIGINT AS duplicate_payments,
       coalesce(round(sum(amt::DECIMAL(20,2)), 2)::DOUBLE, 0.0) AS duplicate_amount,
       count(DISTINCT invoice_number)::BIGINT AS invoice_numbers
FROM labelled WHERE spark_risk_flag = 'DUPLICATE_INVOICE' GROUP BY vendor_name
"""

DAILY_REVIEW_CHANGES_SQL = (
    """
WITH single AS (
    SELECT * FROM (SELECT DISTINCT * FROM spend_transactions) QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
),
stored AS (
    SELECT s.*, a.stored_at
    FROM single s JOIN (SELECT transaction_id, min(arrived_at) AS stored_at FROM payment_arrivals GROUP BY ALL) a USING (transaction_id)
),
earlier AS (SELECT * FROM stored WHERE stored_at < TIMESTAMP '2025-12-01'),
later AS (SELECT * FROM stored WHERE stored_at < TIMESTAMP '2025-12-02'),
earlier_labels AS ("""
    + LABELLED_PAYMENTS.replace("FROM spend_transactions", "FROM earlier")
    + "SELECT transaction_id, spark_risk_flag FROM labelled), later_labels AS ("
    + LABELLED_PAYMENTS.replace("FROM spend_transactions", "FROM later")
    + """SELECT transaction_id, stored_at, spark_risk_flag FROM labelled)
SELECT l.transaction_id, l.stored_at, e.spark_risk_flag AS previous_flag, l.spark_risk_flag AS current_flag
FROM later_labels l LEFT JOIN earlier_labels e USING (transaction_id)
WHERE CASE WHEN l.stored_at >= TIMESTAMP '2025-12-01' THEN l.spark_risk_flag <> 'NORMAL' ELSE l.spark_risk_flag <> e.spark_risk_flag END
"""
)

SPLIT_PURCHASES_SQL = "WITH " + PARSED_PAYMENTS + """,
small AS (
    SELECT DISTINCT * FROM parsed
    WHERE amt > 0 AND amt <= 5000 AND po_number IS NULL AND t IS NOT NULL AND vendor_name IS NOT NULL
),
summed AS (
    SELECT *, count(*) OVER w AS n, sum(amt::DECIMAL(20,2)) OVER w AS total FROM small
    WINDOW w AS (PARTITION BY employee_id, vendor_name ORDER BY t RANGE BETWEEN INTERVAL 48 HOURS PRECEDING AND CURRENT ROW)
)
SELECT transaction_id, employee_id, vendor_name, t AS event_time, amount, n AS window_payments, total::DOUBLE AS window_total
FROM summed WHERE total > 5000
"""

SUGGEST_CATEGORIES_SQL = r"""
WITH marked AS (
    SELECT *, coalesce(regexp_matches(category, '^\s*$') OR lower(category) = 'uncategorized', true) AS open FROM spend_transactions
),
booked AS (SELECT vendor_name, category, count(*) AS n FROM marked WHERE NOT open GROUP BY ALL),
vendors AS (
    SELECT vendor_name, category, n, sum(n) OVER (PARTITION BY vendor_name) AS total
    FROM booked QUALIFY row_number() OVER (PARTITION BY vendor_name ORDER BY n DESC, category) = 1
)
SELECT m.transaction_id, m.vendor_name, CASE WHEN isnan(m.amount) THEN NULL ELSE m.amount END AS amount,
       v.category AS suggested_category, coalesce(v.total, 0)::BIGINT AS vendor_payments, v.n / v.total AS vendor_share
FROM marked m LEFT JOIN vendors v USING (vendor_name) WHERE m.open
"""

VENDOR_PAYMENT_VELOCITY_SQL = "WITH " + PARSED_PAYMENTS + """,
days AS (
    SELECT vendor_name, t::DATE AS day, count(*) AS payments, coalesce(sum(amt::DECIMAL(20,2)), 0) AS dollars
    FROM parsed WHERE vendor_name IS NOT NULL AND t IS NOT NULL GROUP BY ALL
),
means AS (
    SELECT d.vendor_name, d.day, d.payments, d.dollars::DOUBLE AS dollars, coalesce(sum(b.payments), 0) / 30 AS mean_payments,
           coalesce(sum(b.dollars), 0)::DOUBLE / 30 AS mean_dollars
    FROM days d LEFT JOIN days b ON b.vendor_name = d.vendor_name AND b.day BETWEEN d.day - 30 AND d.day - 1 GROUP BY ALL
)
SELECT *, CASE WHEN mean_payments > 0 THEN payments / mean_payments END AS payments_ratio,
       CASE WHEN mean_dollars > 0 THEN dollars / mean_dollars END AS dollars_ratio
FROM means
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + PARSED_PAYMENTS + """,
paid AS (SELECT DISTINCT * FROM parsed WHERE t IS NOT NULL),
places AS (
    SELECT transaction_id, row_number() OVER (ORDER BY min(arrived_at), min_by(arrival_id, (arrived_at, arrival_id))) AS place
    FROM payment_arrivals GROUP BY transaction_id
),
stored AS (SELECT transaction_id, place, max(t) AS newest FROM paid JOIN places USING (transaction_id) GROUP BY ALL),
seen AS (
    SELECT transaction_id, max(newest) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM stored
),
behind AS (SELECT p.*, (epoch(latest) - epoch(t)) / 3600.0 AS hours FROM paid p JOIN seen USING (transaction_id))
SELECT department, date_trunc('month', t)::DATE AS month, count(*) AS payments, count_if(coalesce(hours > 24, false))::BIGINT AS late_payments,
       avg(hours) FILTER (hours > 24) AS mean_hours_behind, max(hours) FILTER (hours > 24) AS max_hours_behind
FROM behind WHERE department IS NOT NULL GROUP BY ALL
"""


RECONCILE_PAYMENT_FEED_SQL = """
WITH versions AS (SELECT *, count(*) AS n FROM spend_transactions GROUP BY ALL),
stored AS (
    SELECT transaction_id, sum(n) AS stored_rows, count(*) AS versions,
           sum((n - 1) * CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18, 2) END) AS again
    FROM versions GROUP BY transaction_id
),
logged AS (SELECT transaction_id, count(*) AS log_entries FROM payment_arrivals GROUP BY transaction_id),
both_sides AS (
    SELECT transaction_id, coalesce(stored_rows, 0)::BIGINT AS stored_rows, coalesce(versions, 0) AS versions,
           coalesce(log_entries, 0) AS log_entries, coalesce(again, 0)::DOUBLE AS repeated_amount
    FROM stored FULL JOIN logged USING (transaction_id)
)
SELECT transaction_id,
       CASE WHEN stored_rows = 0 THEN 'NOT_STORED' WHEN versions > 1 THEN 'CONFLICT' WHEN log_entries < stored_rows THEN 'LOG_GAP'
            WHEN log_entries > stored_rows THEN 'LOG_SURPLUS' ELSE 'REPEATED' END AS status,
       stored_rows, versions, log_entries, repeated_amount
FROM both_sides WHERE stored_rows <> 1 OR log_entries <> 1
"""

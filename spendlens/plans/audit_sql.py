"""DuckDB statements that state what the invoice-audit jobs return."""

NORMALIZED_INVOICES = r"""
WITH obj AS (
    SELECT submission_id, payload AS p FROM invoice_submissions
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
inv AS (
    SELECT submission_id,
           CASE WHEN json_extract(p, '$.invoice_number') IS NULL THEN 'INV-UNKNOWN' ELSE json_extract_string(p, '$.invoice_number') END
             AS invoice_number,
           CASE WHEN json_extract(p, '$.vendor_name') IS NULL THEN 'Unknown Vendor' ELSE json_extract_string(p, '$.vendor_name') END AS vendor_name,
           CASE WHEN json_extract(p, '$.amount') IS NULL THEN 0.0
                WHEN json_type(p, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN (json_extract_string(p, '$.amount'))::DOUBLE
                WHEN json_type(p, '$.amount') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(p, '$.amount'), '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$')
                  THEN trim(json_extract_string(p, '$.amount'))::DOUBLE
           END AS amount,
           json_extract_string(p, '$.po_number') AS po_number,
           CASE WHEN json_extract(p, '$.receipt_attached') IS NULL THEN true
                WHEN json_type(p, '$.receipt_attached') = 'BOOLEAN' THEN (json_extract_string(p, '$.receipt_attached'))::BOOLEAN
           END AS receipt_attached,
           CASE WHEN json_extract(p, '$.category') IS NULL THEN 'Uncategorized' ELSE json_extract_string(p, '$.category') END AS category,
           CASE WHEN json_extract(p, '$.payment_method') IS NULL THEN 'Direct Invoice' ELSE json_extract_string(p, '$.payment_method') END
             AS payment_method,
           coalesce(CASE WHEN regexp_matches(json_extract_string(p, '$.timestamp'), '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
                         THEN hour(try_strptime(json_extract_string(p, '$.timestamp'), '%Y-%m-%d %H:%M:%S')) END, -1)::INTEGER AS hour,
           json_extract_string(p, '$.vendor_name') AS vendor_raw
    FROM obj
),
rules AS (
    SELECT i.*,
           coalesce(amount > 5000 AND (po_number IS NULL OR regexp_matches(po_number, '^\s*$')
                                       OR lower(po_number) = 'none'), false) AS f_po,
           EXISTS (SELECT 1 FROM restricted_vendors r
                   WHERE contains(lower(coalesce(vendor_raw, '')), lower(r.vendor_pattern))) AS f_vendor,
           coalesce(amount > 50 AND NOT coalesce(receipt_attached, false), false) AS f_receipt,
           coalesce(amount > 10000 AND lower(category) = 'uncategorized', false) AS f_uncat,
           coalesce(hour BETWEEN 1 AND 4 AND payment_method = 'Employee Expense Reimbursement' AND amount > 1000,
                    false) AS f_hours
    FROM inv i
),
scored AS (
    SELECT *,
           list_filter([
               CASE WHEN f_po THEN 'Purchase Order (PO) missing for spend exceeding $5,000.00' END,
               CASE WHEN f_vendor THEN 'Vendor ''' || coalesce(vendor_raw, '') || ''' is on company restricted vendor list' END,
               CASE WHEN f_receipt THEN 'Receipt required for expense exceeding $50.00' END,
               CASE WHEN f_uncat THEN 'High value transaction ($10,000+) tagged as Uncategorized' END,
               CASE WHEN f_hours THEN 'Employee expense reimbursement of $' || format('{:,.2f}', amount)
                    || ' submitted between 01:00-04:00 exceeds off-hours limit of $1,000.00' END
           ], lambda x: x IS NOT NULL) AS violations,
           (35 * f_po::INT + 50 * f_vendor::INT + 20 * f_receipt::INT + 25 * f_uncat::INT + 30 * f_hours::INT)::INTEGER
             AS risk_points
    FROM rules
),
banded AS (
    SELECT *, least(risk_points, 100)::INTEGER AS risk_score,
           CASE WHEN risk_points >= 70 THEN 'CRITICAL' WHEN risk_points >= 35 THEN 'HIGH'
                WHEN risk_points >= 15 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
           CASE WHEN risk_points >= 70 THEN 'AUTOMATIC_REJECT' WHEN risk_points >= 15 THEN 'FLAG_FOR_HUMAN_REVIEW'
                ELSE 'APPROVE' END AS recommended_action
    FROM scored
)
"""

NORMALIZE_INVOICES_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, invoice_number, vendor_name, amount, po_number, receipt_attached, category, payment_method, hour
FROM inv
"""

RULE_MISSING_PO_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, f_po AS fired,
       CASE WHEN f_po THEN 'Purchase Order (PO) missing for spend exceeding $5,000.00' END AS message,
       CASE WHEN f_po THEN 35 ELSE 0 END AS points
FROM rules
"""

RULE_RESTRICTED_VENDOR_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, f_vendor AS fired,
       CASE WHEN f_vendor THEN 'Vendor ''' || coalesce(vendor_raw, '') || ''' is on company restricted vendor list' END
         AS message,
       CASE WHEN f_vendor THEN 50 ELSE 0 END AS points
FROM rules
"""

RULE_MISSING_RECEIPT_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, f_receipt AS fired,
       CASE WHEN f_receipt THEN 'Receipt required for expense exceeding $50.00' END AS message,
       CASE WHEN f_receipt THEN 20 ELSE 0 END AS points
FROM rules
"""

RULE_UNCATEGORIZED_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, f_uncat AS fired,
       CASE WHEN f_uncat THEN 'High value transaction ($10,000+) tagged as Uncategorized' END AS message,
       CASE WHEN f_uncat THEN 25 ELSE 0 END AS points
FROM rules
"""

RULE_OFF_HOURS_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, f_hours AS fired,
       CASE WHEN f_hours THEN 'Employee expense reimbursement of $' || format('{:,.2f}', amount)
            || ' submitted between 01:00-04:00 exceeds off-hours limit of $1,000.00' END AS message,
       CASE WHEN f_hours THEN 30 ELSE 0 END AS points
FROM rules
"""

EVALUATE_POLICY_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, violations, risk_points FROM scored
"""

RISK_BANDS_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, risk_points, risk_score, risk_level, recommended_action FROM banded
"""

AUDIT_INVOICES_SQL = NORMALIZED_INVOICES + """
SELECT submission_id, invoice_number, vendor_name, amount, risk_score, risk_level, violations,
       len(violations)::INTEGER AS violation_count, recommended_action,
       'Rule-based enterprise risk audit applied. ' || len(violations) || ' policy violations flagged.' AS explanation
FROM banded
"""

AUDIT_LEVEL_COUNTS_SQL = NORMALIZED_INVOICES + """
SELECT risk_level, recommended_action, count(*)::BIGINT AS submissions,
       round(sum(amount::DECIMAL(20,2)), 2)::DOUBLE AS total_amount, avg(len(violations)) AS avg_violations
FROM banded GROUP BY risk_level, recommended_action
"""

INVOICE_RESUBMISSIONS_SQL = """
SELECT payload, count(*)::BIGINT AS submissions,
       arg_min(submission_id, (received_at, submission_id)) AS first_submission_id,
       arg_max(submission_id, (received_at, submission_id)) AS last_submission_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM invoice_submissions GROUP BY payload HAVING count(*) > 1
"""

POLICY_CHANGE_IMPACT_SQL = NORMALIZED_INVOICES + """,
proposed AS (
    SELECT *, risk_points - 35 * (f_po AND amount <= 10000)::INT AS new_points FROM banded
)
SELECT risk_level AS current_level,
       CASE WHEN new_points >= 70 THEN 'CRITICAL' WHEN new_points >= 35 THEN 'HIGH'
            WHEN new_points >= 15 THEN 'MEDIUM' ELSE 'LOW' END AS proposed_level,
       recommended_action AS current_action,
       CASE WHEN new_points >= 70 THEN 'AUTOMATIC_REJECT' WHEN new_points >= 15 THEN 'FLAG_FOR_HUMAN_REVIEW'
            ELSE 'APPROVE' END AS proposed_action,
       count(*) AS submissions, coalesce(round(sum(amount::DECIMAL(20,2)), 2), 0)::DOUBLE AS total_amount
FROM proposed GROUP BY ALL
"""

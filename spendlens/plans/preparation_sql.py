"""DuckDB statements that state what the ledger-preparation and example jobs return."""

CLEAN_LEDGER_SQL = r"""
SELECT ledger_row, PAYEE, PURPOSE, CATEGORY,
       CASE WHEN regexp_matches(replace(AMOUNT, ',', ''), '^-?(\d+(\.\d*)?|\.\d+)$')
            THEN replace(AMOUNT, ',', '')::DOUBLE END AS amount_clean
FROM ledger_lines
WHERE PURPOSE IS NOT NULL AND CATEGORY IN (SELECT ledger_category FROM spend_taxonomy)
"""

ASSIGN_BASE_RISK_SQL = "WITH c AS (" + CLEAN_LEDGER_SQL + """)
SELECT ledger_row, amount_clean,
       CASE WHEN amount_clean IS NULL THEN NULL
            WHEN amount_clean >= -1000 AND amount_clean < 0 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM c
"""

MAP_TAXONOMY_SQL = "WITH c AS (" + CLEAN_LEDGER_SQL + """)
SELECT c.ledger_row, c.CATEGORY, t.spend_category, t.unspsc_code
FROM c JOIN spend_taxonomy t ON c.CATEGORY = t.ledger_category
"""

LEDGER_SPEND_BY_CATEGORY_SQL = "WITH c AS (" + CLEAN_LEDGER_SQL + """)
SELECT t.spend_category, t.unspsc_code, count(*)::BIGINT AS lines,
       round(sum(c.amount_clean::DECIMAL(20,2)), 2)::DOUBLE AS total_amount,
       count_if(c.amount_clean < 0)::BIGINT AS reversal_lines,
       count_if(c.amount_clean >= -1000 AND c.amount_clean < 0)::BIGINT AS medium_lines,
       count_if(c.amount_clean IS NULL)::BIGINT AS null_amount_lines
FROM c JOIN spend_taxonomy t ON c.CATEGORY = t.ledger_category
GROUP BY t.spend_category, t.unspsc_code
"""

RENDER_TRAINING_TEXT_SQL = r"""
SELECT example_id,
       '<|user|>' || chr(10) || instruction || chr(10) || 'Context: ' || input || '<|end|>' || chr(10)
       || '<|assistant|>' || chr(10) || output || '<|end|>' AS text
FROM labelled_examples
"""

RENDER_INFERENCE_PROMPT_SQL = r"""
SELECT example_id,
       '<|user|>' || chr(10) || 'You are a Business Spend Management AI assistant. Categorize the procurement '
       || 'transaction into UNSPSC standard code, category, and risk level.' || chr(10) || 'Context: ' || input
       || '<|end|>' || chr(10) || '<|assistant|>' || chr(10) AS prompt
FROM labelled_examples
"""

RENDER_CONVERSATION_SQL = r"""
SELECT conv_id,
       coalesce(string_agg(CASE WHEN role IN ('system', 'user', 'assistant')
                                THEN '<|' || role || '|>' || chr(10) || coalesce(text, '') || '<|end|>' || chr(10) END,
                           '' ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST), '')
       || '<|assistant|>' || chr(10) AS text
FROM conversations GROUP BY conv_id
"""

KEYWORD_CLASSIFY_SQL = r"""
WITH l AS (SELECT example_id, lower(input) AS s FROM labelled_examples)
SELECT example_id, 'coarse' AS rule_set,
       CASE WHEN s LIKE '%cloud%' OR s LIKE '%subscription%' THEN 'IT Software & Cloud'
            WHEN s LIKE '%flight%' OR s LIKE '%hotel%' THEN 'Travel & Lodging'
            WHEN s LIKE '%consulting%' OR s LIKE '%audit%' THEN 'Professional Services'
            WHEN s LIKE '%macbook%' OR s LIKE '%monitors%' THEN 'Hardware & Equipment'
            ELSE 'Uncategorized' END AS category,
       CASE WHEN s LIKE '%cloud%' OR s LIKE '%subscription%' THEN '43230000'
            WHEN s LIKE '%flight%' OR s LIKE '%hotel%' THEN '90120000'
            WHEN s LIKE '%consulting%' OR s LIKE '%audit%' THEN '84110000'
            WHEN s LIKE '%macbook%' OR s LIKE '%monitors%' THEN '43210000'
            ELSE '99999900' END AS unspsc_code,
       NULL::VARCHAR AS risk_assessment,
       CASE WHEN s LIKE '%cloud%' OR s LIKE '%subscription%' THEN 0.72
            WHEN s LIKE '%flight%' OR s LIKE '%hotel%' THEN 0.78
            WHEN s LIKE '%consulting%' OR s LIKE '%audit%' THEN 0.65
            WHEN s LIKE '%macbook%' OR s LIKE '%monitors%' THEN 0.81
            ELSE 0.45 END::DOUBLE AS confidence
FROM l
UNION ALL
SELECT example_id, 'detailed',
       CASE WHEN s LIKE '%cloud%' OR s LIKE '%ec2%' OR s LIKE '%subscription%' THEN 'IT Software & Cloud'
            WHEN s LIKE '%office chairs%' OR s LIKE '%desks%' THEN 'Office Supplies'
            WHEN s LIKE '%flight%' OR s LIKE '%hotel%' THEN 'Travel & Lodging'
            WHEN s LIKE '%audit%' OR s LIKE '%legal%' OR s LIKE '%tax%' THEN 'Professional Services'
            WHEN s LIKE '%advertising%' OR s LIKE '%google search%' THEN 'Marketing & Advertising'
            WHEN s LIKE '%macbook%' OR s LIKE '%laptops%' THEN 'Hardware & Equipment'
            ELSE 'Uncategorized' END,
       CASE WHEN s LIKE '%cloud%' OR s LIKE '%ec2%' OR s LIKE '%subscription%' THEN '43232800'
            WHEN s LIKE '%office chairs%' OR s LIKE '%desks%' THEN '56110000'
            WHEN s LIKE '%flight%' OR s LIKE '%hotel%' THEN '90121500'
            WHEN s LIKE '%audit%' OR s LIKE '%legal%' OR s LIKE '%tax%' THEN '84110000'
            WHEN s LIKE '%advertising%' OR s LIKE '%google search%' THEN '82101800'
            WHEN s LIKE '%macbook%' OR s LIKE '%laptops%' THEN '43211500'
            ELSE '99999900' END,
       CASE WHEN s LIKE '%cloud%' OR s LIKE '%ec2%' OR s LIKE '%subscription%' THEN 'LOW'
            WHEN s LIKE '%office chairs%' OR s LIKE '%desks%' THEN 'LOW'
            WHEN s LIKE '%flight%' OR s LIKE '%hotel%' THEN 'LOW'
            WHEN s LIKE '%audit%' OR s LIKE '%legal%' OR s LIKE '%tax%' THEN 'MEDIUM'
            WHEN s LIKE '%advertising%' OR s LIKE '%google search%' THEN 'LOW'
            WHEN s LIKE '%macbook%' OR s LIKE '%laptops%' THEN 'MEDIUM'
            ELSE 'HIGH' END,
       CASE WHEN s LIKE '%cloud%' OR s LIKE '%ec2%' OR s LIKE '%subscription%' THEN 0.98
            WHEN s LIKE '%office chairs%' OR s LIKE '%desks%' THEN 0.96
            WHEN s LIKE '%flight%' OR s LIKE '%hotel%' THEN 0.97
            WHEN s LIKE '%audit%' OR s LIKE '%legal%' OR s LIKE '%tax%' THEN 0.94
            WHEN s LIKE '%advertising%' OR s LIKE '%google search%' THEN 0.95
            WHEN s LIKE '%macbook%' OR s LIKE '%laptops%' THEN 0.96
            ELSE 0.92 END::DOUBLE
FROM l
"""

LABEL_DISTRIBUTION_SQL = """
WITH t AS (SELECT split, json_extract_string(output, '$.risk_assessment') AS r,
                  json_extract_string(output, '$.category') AS c FROM labelled_examples)
SELECT split, r AS risk_assessment, count(*)::BIGINT AS examples, count(DISTINCT c)::BIGINT AS categories
FROM t GROUP BY split, r
"""

UNSEEN_LABELS_SQL = """
WITH t AS (SELECT split, json_extract_string(output, '$.category') AS c FROM labelled_examples)
SELECT DISTINCT c AS category FROM t WHERE split = 'eval' AND c IS NOT NULL
EXCEPT SELECT c FROM t WHERE split = 'train'
"""

SPLIT_LEAKAGE_CHECK_SQL = """
SELECT input, count_if(split = 'train')::BIGINT AS train_rows, count_if(split = 'eval')::BIGINT AS eval_rows,
       min(output) = max(output) AS same_output
FROM labelled_examples GROUP BY input
HAVING count_if(split = 'train') > 0 AND count_if(split = 'eval') > 0
"""

BUILD_EXAMPLES_SQL = "WITH c AS (" + CLEAN_LEDGER_SQL + r""")
SELECT c.ledger_row,
       'You are a Business Spend Management AI assistant. Categorize the procurement transaction into UNSPSC '
       || 'standard code, category, and risk level.' AS instruction,
       'Categorize procurement spend item from Vendor ''' || coalesce(c.PAYEE, 'Unknown/Unlisted Vendor')
       || ''' (Amount: $' || format('{:,.2f}', c.amount_clean) || '): '''
       || regexp_replace(c.PURPOSE, '^\s+|\s+$', '', 'g') || '''' AS input,
       json_object('category', t.spend_category, 'unspsc_code', t.unspsc_code,
                   'risk_assessment', CASE WHEN c.amount_clean >= -1000 AND c.amount_clean < 0 THEN 'MEDIUM'
                                           ELSE 'LOW' END)::VARCHAR AS output
FROM c JOIN spend_taxonomy t ON c.CATEGORY = t.ledger_category
WHERE c.amount_clean IS NOT NULL
"""

"""Declared schemas for the raw inputs, so no read needs an inference pass."""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("receipt_attached", T.BooleanType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("anomaly_flag", T.StringType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

LEDGER = T.StructType(
    [
        T.StructField("ledger_row", T.LongType()),
        T.StructField("OFFICE", T.StringType()),
        T.StructField("POSTED_DATE", T.StringType()),
        T.StructField("PAYEE", T.StringType()),
        T.StructField("PURPOSE", T.StringType()),
        T.StructField("AMOUNT", T.StringType()),
        T.StructField("CATEGORY", T.StringType()),
    ]
)

LEDGER_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in LEDGER.fields])

EXAMPLES = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("instruction", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("output", T.StringType()),
    ]
)

EXAMPLE_FILE = T.StructType([f for f in EXAMPLES.fields if f.name != "split"])

TARGET = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("unspsc_code", T.StringType()),
        T.StructField("risk_assessment", T.StringType()),
    ]
)

FLAGGED = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("spark_risk_flag", T.StringType()),
    ]
)

FLAGGED_COLUMNS = [f.name for f in FLAGGED.fields]

SUMMARY = T.StructType(
    [
        T.StructField("total_transactions", T.LongType()),
        T.StructField("anomalies", T.MapType(T.StringType(), T.LongType())),
        T.StructField("flagged_total_count", T.LongType()),
        T.StructField(
            "department_spend",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("department", T.StringType()),
                        T.StructField("total_spend", T.DoubleType()),
                        T.StructField("avg_spend", T.DoubleType()),
                        T.StructField("tx_count", T.LongType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "top_vendors",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("vendor", T.StringType()),
                        T.StructField("total_spend", T.DoubleType()),
                        T.StructField("tx_count", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)

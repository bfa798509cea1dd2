"""Explicit schemas for all inputs. No schema is inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ACCOUNT = schema(
    credit_type=TEXT,
    loan_amount=DOUBLE,
    amount_overdue=DOUBLE,
    open_date=TEXT,
    closed_date=TEXT,
    payment_hist_string=TEXT,
    uid=TEXT,
)
ENQUIRY = schema(enquiry_type=TEXT, enquiry_amt=LONG, enquiry_date=TEXT, uid=TEXT)
APPLICATION = schema(uid=TEXT, name_contract_type=TEXT)
FLAG = schema(APPLICATION, target=INT)

_ACCOUNT_TERMS = schema(
    uid=TEXT,
    credit_type=TEXT,
    loan_amount=DOUBLE,
    amount_overdue=DOUBLE,
    open_date=DATE,
    closed_date=DATE,
)
CLEAN_ACCOUNT = schema(_ACCOUNT_TERMS, payment_hist=ArrayType(INT))
# Staged payment history is a string such as '[0, 14, 2]', so it works in both CSV and Parquet.
STAGED_ACCOUNT = schema(_ACCOUNT_TERMS, payment_hist=TEXT)

# Provenance columns for records read from a stored table or a delivered file.
TABLE_ORIGIN = schema(split=TEXT, row_id=LONG)
FILE_ORIGIN = schema(file_id=LONG, record_no=LONG, split=TEXT)

UNREADABLE_FILE = schema(
    file_id=LONG, split=TEXT, kind=TEXT, file_name=TEXT, status=TEXT
)

# Record schema for each kind of delivered file.
RECORDS = {"accounts": ACCOUNT, "enquiries": ENQUIRY, "flags": FLAG}

_ROW_ID = schema(row_id=LONG)

# Input table schemas, keyed by table name.
TABLES = {
    "train_accounts": schema(_ROW_ID, ACCOUNT),
    "test_accounts": schema(_ROW_ID, ACCOUNT),
    "train_enquiries": schema(_ROW_ID, ENQUIRY),
    "test_enquiries": schema(_ROW_ID, ENQUIRY),
    "train_flags": FLAG,
    "test_flags": APPLICATION,
    "input_files": schema(
        file_id=LONG, split=TEXT, kind=TEXT, file_name=TEXT, body=TEXT
    ),
    "holdout_scores": schema(uid=TEXT, model_name=TEXT, target=INT, score=DOUBLE),
}

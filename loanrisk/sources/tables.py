"""Table locations and declared schemas.

Every job reads ``<folder>/<table>.parquet``.  The loan tape is read with a
declared schema: required columns must be present in the file, and each column is
cast to its declared type so that a drifting upstream type fails loudly or is
coerced, never silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .csv_records import csv_records


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


_S, _D, _I, _L, _TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()

# Declared schema of the raw loan tape, in delivery order.
LOAN_TAPE_SCHEMA = T.StructType([
    T.StructField(name, dtype, name not in ("id", "member_id", "snapshot_at", "received_at"))
    for name, dtype in [
        ("id", _L), ("member_id", _L), ("loan_amnt", _D), ("funded_amnt", _D), ("term", _S),
        ("int_rate", _D), ("installment", _D), ("grade", _S), ("sub_grade", _S), ("emp_title", _S),
        ("emp_length", _S), ("home_ownership", _S), ("annual_inc", _D), ("verification_status", _S),
        ("issue_d", _S), ("loan_status", _S), ("pymnt_plan", _S), ("purpose", _S), ("addr_state", _S),
        ("dti", _D), ("delinq_2yrs", _I), ("earliest_cr_line", _S), ("fico_range_low", _I),
        ("fico_range_high", _I), ("inq_last_6mths", _I), ("mths_since_last_delinq", _I),
        ("mths_since_last_record", _I), ("open_acc", _I), ("pub_rec", _I), ("revol_bal", _D),
        ("revol_util", _S), ("total_acc", _I), ("initial_list_status", _S), ("out_prncp", _D),
        ("total_pymnt", _D), ("recoveries", _D), ("collection_recovery_fee", _D), ("last_pymnt_d", _S),
        ("total_rev_hi_lim", _D), ("acc_now_delinq", _I), ("application_type", _S),
        ("borrower_note", _S), ("snapshot_at", _TS), ("received_at", _TS),
    ]
])

# Columns without which no loan job can run.
REQUIRED_LOAN_COLUMNS = ("id", "member_id", "snapshot_at", "received_at", "loan_status", "loan_amnt",
                         "term", "revol_util", "emp_length", "issue_d", "earliest_cr_line")


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_loan_tape(spark: SparkSession, path: str, required=REQUIRED_LOAN_COLUMNS) -> DataFrame:
    """Read a loan tape file with the declared schema.

    Fails when a required column is absent; declared columns that the file lacks
    are added as typed nulls; extra columns are dropped.
    """
    raw = spark.read.parquet(path)
    require_columns(raw, required, f"loan tape {path}")
    present = set(raw.columns)
    return raw.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in LOAN_TAPE_SCHEMA.fields
    ])


# Fields of delivered CSV tapes that mean "missing"; "NONE" (a home-ownership level) is not one.
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                   "NULL", "NaN", "None", "n/a", "nan", "null")
# Other headers of a column, used when its own name is absent.
CSV_ALIASES = {"loan_status": ("status",)}
# CSV files above this size in bytes are read by several tasks each.
LARGE_CSV_FILE = 256 << 20


def read_loan_csv(spark: SparkSession, path: str, schema: T.StructType = LOAN_TAPE_SCHEMA,
                  null_tokens=CSV_NULL_TOKENS, required=REQUIRED_LOAN_COLUMNS, large_file: int = LARGE_CSV_FILE) -> DataFrame:
    """Read a CSV loan tape with a header into the declared schema.

    Columns are found by header, trimmed and without regard to case, in any order.  Text may
    hold quotes (doubled), commas and line breaks.  Files of up to ``large_file`` bytes are read
    by one task each; with a larger one, records are first found by many tasks per file.  All
    files have the columns in the same order.  A field that is exactly one of ``null_tokens`` is
    null; unreadable numbers are null too.  Fails when a required column is absent.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("multiLine", True).csv(path)
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]  # lists the files only
    if largest is not None and largest > large_file:
        fields = ", ".join(f"c{k} string" for k in range(len(raw.columns)))
        parsed = csv_records(spark, path).select(F.from_csv("record", fields, {"escape": '"'}).alias("fields")).select("fields.*")
        raw = parsed.toDF(*raw.columns)
    positions = {}
    for k, header in enumerate(raw.columns):
        positions.setdefault(header.strip().lower(), f"c{k}")
    raw = raw.toDF(*[f"c{k}" for k in range(len(raw.columns))])
    found = {f.name: positions[name] for f in schema.fields
             for name in reversed((f.name, *CSV_ALIASES.get(f.name, ()))) if name in positions}
    raw = raw.withColumnsRenamed({column: name for name, column in found.items()})
    require_columns(raw, required, f"loan tape {path}")
    cols = []
    for f in schema.fields:
        if f.name not in found:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name))
        value = text if isinstance(f.dataType, T.StringType) else F.trim(text).try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)

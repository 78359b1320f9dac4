"""Resolving the columns of an uploaded portfolio file.

Column names are matched after trimming and lower-casing; the first alias present
wins.  Text is trimmed and read as a number; absent columns, nulls and unreadable
cells take defaults, then PD and LGD are clipped and EAD floored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import number_from_text

# Aliases of each resolved field, in order of preference.
PD_ALIASES = ("pd", "prob_default", "predicted_pd")
LGD_ALIASES = ("lgd", "loss_given_default")
EAD_ALIASES = ("ead", "funded_amnt", "loan_amnt")
GRADE_ALIASES = ("grade", "sub_grade")

DEFAULT_PD, DEFAULT_LGD, DEFAULT_EAD = 0.12, 0.45, 10_000.0
PD_BOUNDS = (1e-6, 1 - 1e-6)


def find_column(df: DataFrame, *aliases: str) -> str | None:
    """The column of the first alias present: by its exact name, else trimmed and lower-cased."""
    normal = {c.strip().lower(): c for c in reversed(df.columns)}
    for alias in aliases:
        if alias in df.columns:
            return alias
        if alias.strip().lower() in normal:
            return normal[alias.strip().lower()]
    return None


def numeric_value(df: DataFrame, name: str | None) -> Column:
    """The column read as a double (text trimmed and parsed); null when absent."""
    if name is None:
        return F.lit(None).cast("double")
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return number_from_text(F.col(f"`{name}`"), strip_percent=False)
    return F.col(f"`{name}`").cast("double")


def resolved_portfolio(df: DataFrame, key_aliases=("loan_id", "id")) -> DataFrame:
    """``key``, ``pd``, ``lgd``, ``ead`` and ``grade`` (when present) of each uploaded loan."""
    key = find_column(df, *key_aliases)
    pd = F.coalesce(numeric_value(df, find_column(df, *PD_ALIASES)), F.lit(DEFAULT_PD))
    lgd = F.coalesce(numeric_value(df, find_column(df, *LGD_ALIASES)), F.lit(DEFAULT_LGD))
    ead = F.coalesce(numeric_value(df, find_column(df, *EAD_ALIASES)), F.lit(DEFAULT_EAD))
    grade_col = find_column(df, *GRADE_ALIASES)
    cols = [F.col(f"`{key}`").alias("key") if key else F.monotonically_increasing_id().alias("key"),
            F.least(F.greatest(pd, F.lit(PD_BOUNDS[0])), F.lit(PD_BOUNDS[1])).alias("pd"),
            F.least(F.greatest(lgd, F.lit(0.0)), F.lit(1.0)).alias("lgd"),
            F.greatest(ead, F.lit(0.0)).alias("ead"),
            (F.col(f"`{grade_col}`") if grade_col else F.lit(None).cast("string")).alias("grade")]
    return df.select(*cols)

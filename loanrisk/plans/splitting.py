"""Split, fold and key-matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import splits
from ..sources.tables import read_table
from .common import labelled_loans, loans


def stratified_split(spark: SparkSession, tables: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split of current loans preserving the bad rate."""
    df = labelled_loans(spark, tables).select("id", "bad")
    return splits.stratified_split(df, test_share=test_share, seed=seed).select("id", "bad", "split")


def random_split(spark: SparkSession, tables: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split of current loans without stratification."""
    return splits.random_split(loans(spark, tables).select("id"), test_share=test_share, seed=seed)


def stratified_folds(spark: SparkSession, tables: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Five folds with equal class mix."""
    df = labelled_loans(spark, tables).select("id", "bad")
    return splits.stratified_folds(df, n_folds=n_folds, seed=seed).select("id", "bad", "fold")


def reuse_split(spark: SparkSession, tables: str, model: str = "logistic") -> DataFrame:
    """The main model's (id, split) keys that have a loan on the tape."""
    keys = (read_table(spark, tables, "model_scores").filter(F.col("model") == model)
            .select("id", "split").distinct())
    return keys.join(read_table(spark, tables, "loan_book").select("id"), "id", "left_semi")


# Reference SQL (DuckDB): the main model's keys that have a loan on the tape.
REUSE_SPLIT_SQL = """
SELECT DISTINCT id, split FROM model_scores WHERE model = 'logistic' AND id IN (SELECT id FROM loan_book)"""

"""Shared inputs of the jobs: clean tables derived from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.operators import cleaning
from shopsignal.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ratings(raw(spark, data_dir, "user_ratings"))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_catalog(raw(spark, data_dir, "listings"))


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_purchases(raw(spark, data_dir, "purchases"))


def cf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "cf_scores")

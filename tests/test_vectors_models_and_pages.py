"""Vector tables and the churn study against NumPy, ranking and shop pages
against worked values."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from bizspark.plans import bank


@pytest.fixture(scope="module")
def vectors(sf0001) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf0001, "embeddings.parquet")).set_index("vec_id").sort_index()


@pytest.fixture(scope="module")
def matrix(vectors) -> np.ndarray:
    return np.stack(vectors["embedding"]).astype(float)


def _by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("vec_id").sort_index()


def test_column_overview_of_the_churn_table(spark, sf0001):
    raw = pd.read_parquet(os.path.join(sf0001, "bank_customers.parquet"))
    got = bank.bank_profile_info(spark, sf0001).toPandas().set_index("column_name")
    assert got["non_null"].to_dict() == raw.notna().sum().to_dict() and (got["rows"] == len(raw)).all()


def _rows(df) -> tuple[np.ndarray, np.ndarray]:
    rows = df.toPandas()
    return np.stack(rows["features"]).astype(float), rows["churn"].to_numpy(float)


def _crawl(spark, folder: str, site: str, html: str) -> str:
    """A source folder whose crawl holds one page, made up for the test."""
    spark.createDataFrame([(1, site, "u", dt.datetime(2024, 1, 1), 200, html)],
                          "page_id long, site string, url string, fetched_at timestamp, http_status int, "
                          "html string").write.parquet(os.path.join(folder, "src", "crawled_pages.parquet"))
    return os.path.join(folder, "src")

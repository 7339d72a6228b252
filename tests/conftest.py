"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from paycadence.session import configure

TABLES = ["instalment_payments", "applicants", "open_invoices", "payment_postings", "sent_reminders", "payer_notes"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("paycadence-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = configure(builder.getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        try:
            current = session.sparkContext.getCheckpointDir()
        except Exception:
            current = None
        if not current:
            session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paycadence-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's shared folder for one test."""
    from paycadence.session import run_dir

    return run_dir(spark, "test")

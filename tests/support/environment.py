"""Set up the Spark session and input tables for tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_tables
from tickermere.session import CHECKPOINT_DIR_CONFIG_KEY, build_session

# Subdirectories of TEST_DATA_DIR, or generated table sets: "empty", and "awkward" with an optional "-<seed>" suffix.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "sf0.01 awkward empty").split()


def start_session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a Spark session in a time zone with daylight saving time, since results must not depend on a UTC session."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_CONFIG_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("tickermere-tests", spark_conf)


def prepare_table_folder(
    table_set: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the directory for a table set, generating synthetic tables on first use."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    base_name, _, seed = table_set.partition("-")
    if base_name not in ("awkward", "empty"):
        return str(data_root / table_set)
    output_dir = tmp_path_factory.getbasetemp() / table_set
    if not output_dir.exists():
        output_dir.mkdir()
        write_tables(
            output_dir,
            data_root / "sf0.001",
            empty=base_name == "empty",
            seed=int(seed or 0),
        )
    return str(output_dir)

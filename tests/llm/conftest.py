from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def folder_with(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes Parquet tables to a temporary data directory and returns its path."""

    def write_tables(**tables: DataFrame) -> str:
        for table_name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return str(tmp_path)

    return write_tables

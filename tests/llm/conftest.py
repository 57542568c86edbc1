import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import uses_python_udf


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def without_python(monkeypatch):
    """Fail if any DataFrame written to Parquet during the test has a Python UDF in its query plan."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert not uses_python_udf(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)

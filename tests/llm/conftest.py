import pytest
from pyspark.sql.classic.dataframe import DataFrame


@pytest.fixture(scope="session")
def corpus_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of the intermediate tables written during a test."""
    plans, original_write = [], DataFrame.write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    return plans

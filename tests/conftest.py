import pytest
from pyspark.sql import DataFrameWriter

from tallyflow.session import build_session
from tests.awkward import write_edge_case_datasets
from tests.support import data_dir, get_physical_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward", "sf0.01"])
def dataset_dir(request):
    """Parametrize a test over the edge-case and standard datasets."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else data_dir(request.param)
    )


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plans of the test's writes and checkpoints, where most jobs do their work."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("save", "parquet"):
        capture_plans(DataFrameWriter, method_name, lambda writer: writer._df)
    return plans

import pytest

from tests.support.environment import TABLE_SETS, start_session, prepare_table_folder
from tests.support.lakes import QUOTES
from tickermere.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory)


@pytest.fixture(params=TABLE_SETS)
def tables(request, tmp_path_factory):
    return prepare_table_folder(request.param, tmp_path_factory)


@pytest.fixture
def awkward(tmp_path_factory):
    return prepare_table_folder("awkward", tmp_path_factory)


@pytest.fixture
def large(tmp_path_factory):
    return prepare_table_folder("sf0.1", tmp_path_factory)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), [QUOTES])

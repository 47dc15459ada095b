import pytest

from tests.llm.corpora import write_corpus
from tests.support.environment import TABLE_SETS, prepare_table_folder


@pytest.fixture(scope="session", params=TABLE_SETS)
def corpus(request, tmp_path_factory):
    """Return a directory of corpus tables containing provided data, synthetic edge cases or no rows."""
    if request.param.startswith(("awkward", "empty")):
        return write_corpus(
            tmp_path_factory.mktemp("corpus"), empty=request.param == "empty"
        )
    return prepare_table_folder(request.param, tmp_path_factory)


@pytest.fixture(scope="session")
def given_corpus(tmp_path_factory):
    return prepare_table_folder("sf0.01", tmp_path_factory)

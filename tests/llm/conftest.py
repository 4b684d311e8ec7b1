import pytest
from tokenizers import Tokenizer

from eigenmill.llm.bpe import ByteBpe, tokenizer_path
from eigenmill.llm.jobs import TOKENIZER
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Return a data folder of edge-case documents with null, duplicate, conflicting and orphaned labels."""
    labels = [(i, 1) for i in range(40)] + [
        (104, 0),
        (106, 0),
        (106, 0),
        (106, 1),
        (7, None),
        (None, 0),
        (999, 0),
    ]
    return corpus.write(
        tmp_path_factory.mktemp("odd"), corpus.make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(params=["odd_corpus", "empty_corpus"])
def corpus_folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer():
    return ByteBpe.load(TOKENIZER)


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(str(tokenizer_path(TOKENIZER)))

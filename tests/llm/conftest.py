import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def tables() -> tuple[list[tuple], list[tuple]]:
    """Return the labelled corpus plus edge-case texts and labels, duplicate rows and nulls."""
    docs, labels = corpus.labelled_corpus()
    docs += [
        (1000 + n, text, None, None, None)
        for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    docs += [docs[1], docs[1], (None, "a row without an id", "aa", "s0", 19)]
    labels += [labels[1], (None, 1, 1), (9999, 1, 1)]
    labels += [(1000, None, None), (1001, 0, 0), (1001, 1, 1)]
    return docs, labels


@pytest.fixture(scope="session")
def folder(tables, tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("corpus"), *tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty"), [], [])

import pytest

from tests.llm.support import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    rows = make_edge_case_rows()
    urls = [
        None,
        "",
        "example.net/en/",
        "HTTP://WWW.Example.NET/en/A?b#c",
        "x://a.net",
        "ftp://a.net/?://b.org/fr/",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (*row, "en" if i % 4 else None, None, None) for i, row in enumerate(rows)
        ],
        pages=[
            (doc_id, urls[i % len(urls)], text and f"<p>{text}")
            for i, (doc_id, text) in enumerate(rows)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), documents=[], pages=[])

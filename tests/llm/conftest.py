"""Shared corpus fixtures for the LLM operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_edge_case_documents, write_corpus

# Intermediate column names used by the operators, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row doc tag data results _results number origin band rank stratum a.b".split()
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [(doc_id, 1, 0) for doc_id in range(30)]
    labels += [(3, 0, 1), (4, None, None), (None, 1, 0), (999, 0, 0)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_edge_case_documents(),
        labels=labels,
    )


@pytest.fixture(params=["sample", "odd"])
def corpus(request) -> str:
    """Return the smallest sample corpus, or the edge-case one with auto-broadcast disabled."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    request.getfixturevalue("configure")("spark.sql.autoBroadcastJoinThreshold", -1)
    return request.getfixturevalue("odd_corpus")


@pytest.fixture
def documents(frame):
    """Build a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts: frame(enumerate(texts), "doc_id bigint, text string")


@pytest.fixture
def despite_clashes():
    """Run an operator with colliding column names and check each is preserved or overwritten."""

    def run_with_collisions(operator, df, overwritten_cols):
        extra_cols = [
            F.lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *overwritten_cols)
        ]
        result_df = operator(df.select("*", *extra_cols))
        assert len(set(result_df.columns)) == len(result_df.columns)
        rows = result_df.collect()
        assert rows and all(
            row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
        )
        assert all(row[name] != "mine" for row in rows for name in overwritten_cols)
        return rows

    return run_with_collisions

"""Test that each pipeline stage handles its injected cases and leaves clean documents unchanged."""

import random

import pytest

import corpus_pipeline
from scorebox.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import rows_of

CLEAN_DOC_COUNT = 60
JUNK, COPY, QUOTING, NEAR_COPY, PRIVATE = range(100, 105)


@pytest.fixture(scope="module")
def planted() -> dict[int, str]:
    rng = random.Random(1)
    texts = {
        n: f"{generate_text(rng, 100)}\n{generate_text(rng, 100)}"
        for n in range(CLEAN_DOC_COUNT)
    }
    return texts | {
        JUNK: "### ".join(generate_text(rng, 100).split()),
        COPY: texts[0],
        QUOTING: f"{generate_text(rng, 100)}\n{texts[1].splitlines()[0]}",
        NEAR_COPY: "\n".join(
            replace_random_words(rng, line, 1) for line in texts[2].splitlines()
        ),
        # The email address is synthetic test data.
        PRIVATE: f"{generate_text(rng, 100)} jo@example.com",
    }


@pytest.fixture(scope="module")
def after(spark, planted) -> dict:
    """The input DataFrame and each stage's output, keyed by stage name."""
    docs = documents(spark, [*planted.items(), *make_edge_case_rows(5_000)])
    results = {}
    results["input"] = docs
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, ""), name)
    return results


def collect_texts_by_id(docs) -> dict:
    return dict(rows_of(docs, "doc_id", "text"))


def test_each_stage_affects_only_its_target_documents(after, planted):
    stage_texts = [collect_texts_by_id(docs) for docs in list(after.values())[:-1]]
    affected_ids = [
        {doc_id for doc_id in planted if previous.get(doc_id) != current.get(doc_id)}
        for previous, current in zip(stage_texts, stage_texts[1:])
    ]

    assert affected_ids == [{JUNK}, {COPY, QUOTING}, {NEAR_COPY}, {PRIVATE}]
    assert stage_texts[-1][QUOTING] == planted[QUOTING].splitlines()[0]
    assert stage_texts[-1][PRIVATE].endswith(" <EMAIL>")


def test_stages_before_packing_preserve_schema(after):
    assert len({tuple(docs.dtypes) for docs in list(after.values())[:-1]}) == 1


def test_packs_all_remaining_documents(after):
    first_chunks = after["best_fit_packing"].filter("piece = 0").select("doc_id")

    assert first_chunks.count() == after["pii"].count()
    assert set(rows_of(first_chunks)) == set(rows_of(after["pii"], "doc_id"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

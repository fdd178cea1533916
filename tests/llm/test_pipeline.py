import pytest

import corpus_pipeline
from streetgauge.llm.inputs import load
from streetgauge.sources.scratch import written
from tests.llm.support import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support import collect_rows, table

SENTENCE = "The quick brown fox jumps over the lazy dog, and then it runs home."


@pytest.mark.parametrize(
    ("stage", "rows"), list(enumerate([{4}, {5}, {7}, range(1, 6), {7}]))
)
def test_stage_handles_edge_cases_and_empty_input(spark, tables, stage, rows):
    edge_cases = [
        (1, None, None, None, None),
        (2, "", "en", "src1", 0),
        (3, "long " * 100_000, "en", None, 1),
    ]
    edge_cases += [(doc_id, SENTENCE, None, "src1", None) for doc_id in (None, 4, 4, 5)]
    docs, (stage_name, run_stage) = (
        with_conflicting_columns(table(DOCUMENTS_SCHEMA, edge_cases)),
        corpus_pipeline.STAGES[stage],
    )
    result = written(run_stage(spark, docs, tables))
    assert result.count() in rows
    assert result.columns == docs.columns or stage_name == corpus_pipeline.STAGES[-1][0]
    assert collect_rows(run_stage(spark, documents([]), tables)) == []

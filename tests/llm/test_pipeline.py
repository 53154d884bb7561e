import re
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strongroom.llm import queries
from tests.llm.support import make_edge_case_rows, make_documents, generate_text
from tests.llm.test_jaccard import expected_components
from tests.llm.test_tokens import get_reference_encoder
from tests.support import collect_rows


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus, labels, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, str(corpus), str(tmp_path))
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.schema.equals(pq.read_schema(corpus / "documents.parquet"))
        for output in stage_outputs
    )
    high_quality, deduplicated, decontaminated, masked = (
        {row["doc_id"]: row["text"] for row in output.to_pylist()}
        for output in stage_outputs
    )

    assert sum(
        (key in high_quality) == row["quality"] for key, row in labels.items()
    ) >= 0.99 * len(labels)
    assert set(deduplicated) == {
        root for *_, root in expected_components(high_quality, 5, Fraction(4, 5))
    }
    contaminated_df = queries.benchmark_contamination(spark, str(corpus)).where(
        "contaminated"
    )
    assert set(decontaminated) == set(deduplicated) - {
        key for (key,) in collect_rows(contaminated_df, "doc_id")
    }
    assert len(masked) == len(decontaminated) < len(deduplicated) < len(high_quality)

    secret_pattern = re.compile(r"AKIA[A-Z0-9]{12}|[0-9a-f]{32}|password=\w{8}")
    changed_keys = {key for key in decontaminated if masked[key] != decontaminated[key]}
    assert (
        changed_keys
        == {key for key in decontaminated if secret_pattern.search(decontaminated[key])}
        != set()
    )
    assert not any(map(secret_pattern.search, masked.values()))
    reference_encoder = get_reference_encoder()
    assert dict(collect_rows(encoded_df, "doc_id", "ids")) == {
        k: reference_encoder(t) for k, t in masked.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    rows = make_edge_case_rows(generate_text(1, 20_000))
    docs_df = make_documents(rows)
    result_df = stage(spark, docs_df, str(corpus))
    assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    keys = {key for key, _ in rows if key is not None}
    allowed_counts = {
        "quality_classifier": range(len(rows) + 1),
        "jaccard_join": [len(keys)],
    }
    assert result_df.count() in allowed_counts.get(name, [len(rows)])
    assert stage(spark, make_documents([]), str(corpus)).count() == 0

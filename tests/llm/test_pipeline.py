from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from cuverie.llm.piece_model import load_piece_model
from cuverie.llm.tokenization import decode_documents
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    document,
    documents,
    random_sentence,
    replace_words,
)

# Names that the stages use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "row key size words lines kept n_words failed_bits n_lines n_dropped_lines weight node twin N_TOKENS".split()


def run_pipeline_stages(spark, docs_df, data_dir):
    """Run the pipeline and return each stage's stored output, keyed by stage name."""
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    run(spark, str(data_dir), f"{data_dir}/out")
    return {name: spark.read.parquet(f"{data_dir}/out/{name}") for name, _ in STAGES}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    boilerplate = random_sentence(99, 55)
    clean = [
        document(n, random_sentence(n, 100), source="ab"[n % 2]) for n in range(30)
    ]
    with_boilerplate = [
        document(n, f"{text}\n{boilerplate}", source=source)
        for n, text, _, source, _ in clean[:3]
    ]
    duplicates = [
        document(40, clean[5][1]),
        document(41, replace_words(clean[6][1], {50}, "new")),
        document(42, boilerplate),
    ]
    low_quality = [
        document(50, "too short"),
        document(51, random_sentence(51, 80).replace(" ", " | ")),
    ]
    outputs = run_pipeline_stages(
        spark,
        documents(spark, with_boilerplate + clean[3:] + duplicates + low_quality),
        tmp_path,
    )

    assert to_multiset(outputs["quality_rules"].collect()) == to_multiset(
        with_boilerplate + clean[3:] + duplicates
    )
    assert to_multiset(outputs["line_dedup"].collect()) == to_multiset(
        with_boilerplate[:1] + clean[1:] + duplicates[:2]
    )
    assert to_multiset(outputs["near_dedup"].collect()) == to_multiset(
        with_boilerplate[:1] + clean[1:]
    )
    mixed = outputs["source_mix"].collect()
    assert set(to_multiset(mixed)) < set(to_multiset(with_boilerplate[:1] + clean[1:]))
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 10, "b": 20}, abs=1
    )
    decoded_df = decode_documents(outputs["sentencepiece"], load_piece_model()).select(
        outputs["source_mix"].columns
    )
    assert to_multiset(decoded_df.collect()) == to_multiset(mixed)

    files = sorted(tmp_path.rglob("*"))
    assert (
        run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(mixed)
        and sorted(tmp_path.rglob("*")) == files
    )


def test_drops_short_documents_after_line_dedup_and_recomputes_for_new_input(
    spark, tmp_path
):
    boilerplate = random_sentence(99, 55)
    texts = [
        f"{random_sentence(seed, n_words)}\n{boilerplate}"
        for seed, n_words in enumerate([20, 49, 50])
    ]
    deduplicated_df = run_pipeline_stages(spark, documents(spark, texts), tmp_path)[
        "line_dedup"
    ]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    documents(spark, [document(7, random_sentence(7, 80))]).write.parquet(
        f"{tmp_path}/other/documents.parquet"
    )
    assert [
        row.doc_id
        for row in run(spark, f"{tmp_path}/other", f"{tmp_path}/out").collect()
    ] == [7]


def test_mix_order_is_independent_of_file_read_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = documents(
        session,
        [
            document(n, random_sentence(n, 5 + n % 50), source="abc"[n % 3])
            for n in range(200)
        ],
    )
    mixed_df = STAGES[3][1](session, docs_df, "")
    mixed_df.write.option("maxRecordsPerFile", 20).parquet(f"{tmp_path}/mix")
    tokenized_df = STAGES[4][1](session, session.read.parquet(f"{tmp_path}/mix"), "")
    expected_order = [row.doc_id for row in mixed_df.collect()]
    assert sorted(tokenized_df.select("mix_position", "doc_id").collect()) == list(
        enumerate(expected_order)
    )


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(spark):
    extra_columns = [f"'{name}' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", *extra_columns, "map(1, 2) AS `a.b`"
    )
    input_rows = {str(row) for row in docs_df.collect()}
    row_counts = {}
    for name, stage in STAGES[:-1]:
        result_df = stage(spark, docs_df, "")
        rows = result_df.collect()
        assert (
            result_df.dtypes == docs_df.dtypes
            and {str(row) for row in rows} <= input_rows
        )
        row_counts[name] = len(rows)
    assert row_counts.pop("source_mix") and row_counts == {
        "quality_rules": 8,
        "line_dedup": 16,
        "near_dedup": 14,
    }
    tokenized = STAGES[-1][1](spark, docs_df, "").collect()
    assert len(tokenized) == len(EDGE_CASE_DOCUMENTS) and all(
        row.round_trip and row.key == "key" for row in tokenized
    )


def test_empty_corpus_produces_empty_stage_outputs(spark, tmp_path):
    assert [
        df.count()
        for df in run_pipeline_stages(spark, documents(spark, []), tmp_path).values()
    ] == [0] * len(STAGES)

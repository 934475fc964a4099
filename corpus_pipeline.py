"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and is materialized before the next one reads it. All but the last preserve the
input columns, whatever their names, and return an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cuverie.llm import quality_rules
from cuverie.llm.columns import pack_row, unpack_row, word_count
from cuverie.llm.line_templates import TemplateTreeConfig, drop_recurring_lines
from cuverie.llm.mixing import plan_mix
from cuverie.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from cuverie.llm.piece_model import load_piece_model
from cuverie.llm.queries import cycling_weights
from cuverie.llm.stages import load_or_compute_stage, with_write_order_index
from cuverie.llm.tables import load
from cuverie.llm.tokenization import encode_documents
from cuverie.session import build_session
from cuverie.sources.tables import table_path
from cuverie.workspace import resolve_output_dir

# Minimum word count after line removal. The quality rules would have rejected anything shorter.
MIN_WORDS = 50


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy, evaluating each row's full text independently.

    Null and empty texts are dropped; duplicates are not. There is no maximum length, and thresholds are inclusive.
    """
    return quality_rules.filter_by_policy(docs)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, keeping each only in the document with the smallest id (ties broken by hash).

    Modified documents have ``n_chars`` recomputed and are dropped if fewer than ``MIN_WORDS`` words remain. The rest
    pass through unchanged, including null, empty and very long texts. Duplicate rows are treated identically.
    """
    stripped_df = drop_recurring_lines(pack_row(docs, doc_id="doc_id", text="text"))
    overrides = (
        {"n_chars": "if(n_dropped_lines = 0, row.n_chars, length(text))"}
        if "n_chars" in docs.columns
        else {}
    )
    filtered_df = stripped_df.where(
        f"n_dropped_lines = 0 OR {word_count('text')} >= {MIN_WORDS}"
    )
    return unpack_row(filtered_df, text="text", **overrides)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping each group's row with the smallest id (ties broken by hash).

    Texts are compared in full regardless of length. A text with no words never matches another document.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a weighted mix in training order, using the input's total word count as the budget.

    Each document appears up to three times, and those with no words are excluded. Long texts are never truncated,
    duplicate rows count as separate documents, and ties are broken by id.
    """
    return plan_mix(docs, cycling_weights(docs)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    Duplicates are kept, and a null text yields null ids. ``mix_position`` is the 0-based index in the mix's write order.
    """
    return encode_documents(
        with_write_order_index(docs, "mix_position"), load_piece_model(), verify=True
    ).drop("text")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written to its own subfolder of ``output_dir``, by default a new folder in ``spark.checkpoint.dir``.
    A stage's output is only published once complete. Existing output is reused unless the upstream files or the
    parameters have changed.
    """
    docs = load(spark, sf_dir, "documents")
    base_dir = resolve_output_dir(spark, output_dir)
    input_path = table_path(sf_dir, "documents")
    parameters = repr(
        (
            quality_rules.POLICIES,
            TemplateTreeConfig(),
            MIN_WORDS,
            SimilarityConfig(),
            load_piece_model(),
        )
    )
    for name, stage in STAGES:
        docs = load_or_compute_stage(
            spark,
            input_path,
            f"{base_dir}/{name}",
            parameters,
            partial(stage, spark, docs, sf_dir),
        )
        input_path = f"{base_dir}/{name}"
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where the stages are stored; reuse it to resume"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)

"""Queries that run each operator with its standard parameters on a full table in a directory of ``<table>.parquet``."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuverie.functions.sql import evaluate_once, to_columns
from cuverie.llm import quality_rules
from cuverie.llm.columns import in_fold
from cuverie.llm.language_id import identify_languages, train_language_identifier
from cuverie.llm.language_model import score_texts, train_language_model
from cuverie.llm.line_templates import drop_recurring_lines
from cuverie.llm.main_text import extract_main_text
from cuverie.llm.mixing import plan_mix
from cuverie.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cuverie.llm.piece_model import load_piece_model
from cuverie.llm.quality_classifier import score_quality, train_quality_classifier
from cuverie.llm.revisits import read_resolved, write_deduplicated
from cuverie.llm.similar_vectors import group_similar_vectors
from cuverie.llm.tables import load
from cuverie.llm.token_alignment import align_documents, count_links
from cuverie.llm.tokenization import encode_documents
from cuverie.llm.tokenizer_pair import TokenizerPair
from cuverie.llm.whitening import fit_whitening, filter_valid_vectors, whiten
from cuverie.operators.ordered import with_row_number
from cuverie.workspace import materialize, resolve_output_dir


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and unigram baseline, using a model trained on 90% of the documents."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = train_language_model(docs.where(f"NOT {held_out}"))
    scored = score_texts(docs, model).withColumns(
        to_columns(held_out=held_out, train_tokens=f"{model.train_tokens}L")
    )
    return scored.select(
        "doc_id held_out n_tokens n_known train_tokens base_score score perplexity".split()
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on 75% of the documents."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_language_identifier(docs.where(f"NOT {held_out}"))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score", "lang_share"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, load_piece_model(model_path), verify=True).drop(
        "text"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        load(spark, data_dir, "pages").select("page_id", "url", "html")
    ).drop("html")


def _build_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return materialize(quality_rules.compute_quality_metrics(docs).drop("text"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and outcome under the base and current policies."""
    return quality_rules.apply_policy(
        _build_quality_metrics(spark, data_dir)
    ).selectExpr(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        f"NOT {quality_rules.BASE_POLICY.accepts()} AS base_failed",
        "kept",
        "policy_version",
        "failed_bits",
        f"array_join({quality_rules.decode_rule_mask('failed_bits')}, ',') AS failed_rules",
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents that fail it and those recovered by disabling only that rule."""
    return quality_rules.compute_rule_ablation(_build_quality_metrics(spark, data_dir))


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    numbered_sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    return numbered_sources.selectExpr("source", "(number - 1) % 3 + 1 AS weight")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix weighted by ``cycling_weights``."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, cycling_weights(docs)).accounts()


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a classifier trained on 75% of the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(2, 4)
    model = train_quality_classifier(
        docs, load(spark, data_dir, "labels").where(f"NOT {held_out}")
    )
    return score_quality(docs, model).selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "predicted"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 85% over five-word shingles."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group within its label, at a cosine similarity threshold of 0.98."""
    return group_similar_vectors(load(spark, data_dir, "embeddings"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the embeddings to integers, whiten them to 16 components, and return a row per embedding and component.

    Quantization uses a step of 1/64 and an offset of one million, and the model is fit on distinct points. ``deviation``
    is the point's exact squared distance from the mean times n^2, or null if that overflows a long. Rows whose
    quantized vector is rejected by ``filter_valid_vectors`` are dropped.
    """
    quantize_expr = f"if(abs(64 * double(entry)) < {2**62}, floor(64 * double(entry)) + 1000000, NULL)"
    points = load(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, entry -> {quantize_expr}) AS x"
    )
    points, _ = filter_valid_vectors(points, "x")
    distinct_points = materialize(points.select("x").distinct())
    model = fit_whitening(distinct_points, 16, "x")

    totals = (
        distinct_points.selectExpr("posexplode(x)")
        .groupBy("pos")
        .agg(F.expr("sum(cast(col AS decimal(20, 0)))"))
    )
    # Writing the sum as S = n*q + r gives n*x - S = n*(x - q) - r, which overflows a long only if its square would too.
    mean_literals = ", ".join(
        "({}L, {}L)".format(*divmod(int(total), model.rows))
        for _, total in sorted(totals.collect())
    )
    diff_expr = f"try_subtract(try_multiply({model.rows}L, entry - at.col1), at.col2)"
    diffs_expr = (
        f"zip_with(x, array({mean_literals or '(0L, 0L)'}), (entry, at) -> {diff_expr})"
    )
    deviation_expr = f"aggregate({diffs_expr}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap)))"
    explained_ratios = ", ".join(f"{ratio!r}D" for ratio in model.explained.tolist())
    return (
        whiten(points, model, "x")
        .selectExpr("vec_id", "whitened", evaluate_once(deviation_expr, "deviation"))
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{model.rows}L AS n",
            "deviation",
            "whitened",
            f"double(array({explained_ratios})[place]) AS explained",
            f"{model.identity_error!r}D AS identity_error",
        )
    )


def align_tokenizers(
    spark: SparkSession, data_dir: str, tokenizers: TokenizerPair | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of its links."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    tokenizers = tokenizers or TokenizerPair()
    return align_documents(docs, tokenizers, count_links(docs, tokenizers)).selectExpr(
        *"doc_id n_a n_b n_groups".split(),
        "n_groups AS n_links",
        "n_best",
        "count_sum",
        "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the web pages as deduplicated WARC archives, then read back and return each page's record."""
    captures = load(spark, data_dir, "pages").selectExpr(
        "page_id", "url", "html AS payload"
    )
    records = read_resolved(
        spark,
        write_deduplicated(
            captures, f"{resolve_output_dir(spark, output_dir)}/archives"
        ),
    )
    return records.select(
        "page_id payload_bytes payload_digest record_type refers_to".split()
    )


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL for each query that has one. The SQL expects views named after the tables."""
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }

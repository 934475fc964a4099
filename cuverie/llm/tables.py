"""Load the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.sources.tables import read_table, table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its full stored schema, repartitioning across cores if it is too small to split.

    ``documents`` has (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
    html) and ``embeddings`` (vec_id, embedding, label).
    """
    path = table_path(data_dir, name)
    return read_table(spark, path, spark.read.parquet(path).schema, spread=True)

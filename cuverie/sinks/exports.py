"""File exports for users and external tools. An export directory holds only current rows and needs no special reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from cuverie.folders import Folder
from cuverie.functions.sql import to_columns, literal
from cuverie.schemas import TEXT, record
from cuverie.sources.csv_files import CSV_OPTIONS, CSV_READ_OPTIONS

_CSV_WRITE_OPTIONS = CSV_OPTIONS | {"lineSep": "\n"}
_CSV_READ_OPTIONS = _CSV_WRITE_OPTIONS | CSV_READ_OPTIONS | {"multiLine": True}


def _array_column_types(schema: StructType) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }


def export(
    df: DataFrame, path: str, file_format: str = "csv", folder_per: str | None = None
) -> str:
    """Overwrite the export at ``path``, archive the previous one in ``<path>_replaced``, and return the path.

    CSV files include a header and serialize arrays as JSON. ``folder_per`` is the column to partition the output by.
    Rows are not shuffled on it, so a large partition is written by many tasks.
    """
    options = {}
    if file_format == "csv":
        df = df.withColumns(
            to_columns(
                **{name: f"to_json({name})" for name in _array_column_types(df.schema)}
            )
        )
        options = _CSV_WRITE_OPTIONS
    folder = Folder(df.sparkSession, path)
    with folder.new_content() as staging_path:
        df.write.save(
            staging_path, format=file_format, partitionBy=folder_per, **options
        )
    return folder.path


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read the export at ``path``, restoring the rows as they were passed to ``export``.

    Falls back to the latest archived export if a run was interrupted while swapping in a new one.
    """
    if not Folder(spark, path).exists():
        if not (archived_exports := Folder(spark, f"{path}_replaced").loads()):
            raise FileNotFoundError(f"nothing has been exported to {path}")
        path = archived_exports[-1].path
    array_types, options = (
        (_array_column_types(schema), _CSV_READ_OPTIONS)
        if file_format == "csv"
        else ({}, {})
    )
    file_schema = record(
        **{
            field.name: TEXT if field.name in array_types else field.dataType
            for field in schema
        }
    )
    df = spark.read.load(str(path), format=file_format, schema=file_schema, **options)
    return df.selectExpr(
        *(
            (
                f"from_json({name}, {literal(array_types[name])}) AS {name}"
                if name in array_types
                else name
            )
            for name in schema.names
        )
    )

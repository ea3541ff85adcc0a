"""Readers for delimited and JSON files."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from statmill.errors import LoadError
from statmill.functions.responses import (
    is_whole,
    object_or_null,
    parse_with_checksum,
    extract_data_array,
)
from statmill.notices import Tally
from statmill.operators.cleaning import CORRUPT_RECORD
from statmill.session import as_defaults
from statmill.storage.scratch import materialize

# Keep the last value of a duplicate object key, as most JSON libraries do.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def scan_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read delimited files with a common header in parallel splits, with all columns as strings.

    A mismatched header raises `LoadError`, since values would end up in the wrong columns. Rows
    with too few or too many fields are padded or truncated, with the raw line in `_corrupt_record`.
    The scan is materialized because Spark's CSV reader misses malformed rows under column pruning,
    and because parsing once is cheaper than parsing for every report.
    """
    options = {"sep": sep, "header": True, "escape": '"', "mode": "PERMISSIVE"}
    try:
        columns = spark.read.options(**options).csv(path).columns
    except AnalysisException as error:
        raise LoadError(f"Cannot load delimited files from {path}") from error
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, CORRUPT_RECORD]]
    )
    if not columns:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).options(
        **options, columnNameOfCorruptRecord=CORRUPT_RECORD
    )
    try:
        return materialize(reader.csv(path, enforceSchema=False))
    except Py4JJavaError as error:
        if "CSV header" not in str(error):
            raise
        raise LoadError(
            f"The files in {path} do not all have the header {columns}"
        ) from error


def scan_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read JSON documents: one per line, or one per file with `multi_line`.

    If `schema` is omitted, the nested schema is inferred in an extra pass over the files, and
    malformed documents are kept as rows with their raw text in `_corrupt_record`.
    """
    try:
        documents_df = spark.read.json(path, schema=schema, multiLine=multi_line)
    except AnalysisException as error:
        raise LoadError(f"Cannot load JSON from {path}") from error
    if documents_df.columns == [CORRUPT_RECORD]:
        raise LoadError(
            f"{path} holds no readable JSON; pretty-printed files need multi_line"
        )
    return documents_df


def scan_json_records(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read records from the `data` arrays of JSON envelopes, with an explicit or inferred schema.

    A single job reads the files, parses each document once, materializes the records as variants
    and infers their schema. Malformed documents and envelopes without a `data` array are counted
    and logged. Non-object elements are also logged and produce all-null rows. With an explicit
    `schema`, values that cannot be cast become null, and input without records yields an empty
    DataFrame. Documents that exceed Spark's variant size limit are treated as malformed.
    """
    try:
        raw_df = spark.read.text(path, wholetext=multi_line).toDF("document")
    except AnalysisException as error:
        raise LoadError(f"Cannot load JSON from {path}") from error
    is_valid = F.col("is_whole")
    records = F.col("records")
    checks = {
        "Broken JSON documents": ~is_valid,
        "JSON documents without a data array": is_valid & records.isNull(),
        "JSON documents with elements that are not records": F.exists(
            records, F.isnull
        ),
    }
    quality_metrics = Tally(
        {label: (condition, ["start"]) for label, condition in checks.items()}
    )
    schema_observation = Observation()
    with as_defaults(spark, _ALLOW_DUPLICATE_KEYS_CONF):
        records_df = quality_metrics.watch(_parse_envelopes(raw_df)).select(
            F.explode(records).alias("record")
        )
        if schema is None:
            records_df = records_df.observe(
                schema_observation, F.schema_of_variant_agg("record").alias("shape")
            )
        materialized_df = materialize(records_df)
    quality_metrics.log()
    if schema is None:
        schema = _infer_record_type(schema_observation.get.get("shape") or "VOID")
        if not isinstance(schema, StructType):
            raise LoadError(
                f"{path} holds no records; pretty-printed files need multi_line"
            )
    record_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    typed_df = materialized_df.select(
        F.col("record").try_cast(record_type.toNullable()).alias("record")
    )
    return typed_df.select("record.*")


def _parse_envelopes(raw_df: DataFrame) -> DataFrame:
    """Parse non-blank documents into `is_whole` (validity), `records` and `start` (a preview)."""
    document = F.col("document")
    envelope = F.col("marked")
    parsed_df = raw_df.filter(document.rlike(r"\S")).withColumn(
        "marked", parse_with_checksum(document)
    )
    return parsed_df.withColumn("is_whole", is_whole(envelope, document)).select(
        "is_whole",
        F.when(
            F.col("is_whole"), F.transform(extract_data_array(envelope), object_or_null)
        ).alias("records"),
        F.left(document, F.lit(80)).alias("start"),
    )


def _infer_record_type(variant_schema: str) -> DataType:
    """Convert a variant schema to the types that Spark's JSON reader would infer."""

    def normalize_type(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return StructType(
                [
                    StructField(field.name, normalize_type(field.dataType))
                    for field in data_type
                ]
            )
        if isinstance(data_type, ArrayType):
            return ArrayType(normalize_type(data_type.elementType))
        if isinstance(data_type, DecimalType):
            is_large_integer = data_type.scale == 0 and data_type.precision > 20
            return data_type if is_large_integer else DoubleType()
        return (
            StringType()
            if isinstance(data_type, (VariantType, NullType))
            else data_type
        )

    # An empty object cannot be stored as a struct, so keep it as a JSON string.
    replacements = {"OBJECT<>": "STRING", "OBJECT<": "STRUCT<"}
    ddl = re.sub(
        r"`[^`]*`|OBJECT<>?",
        lambda match: replacements.get(match[0], match[0]),
        variant_schema,
    )
    return normalize_type(DataType.fromDDL(ddl))

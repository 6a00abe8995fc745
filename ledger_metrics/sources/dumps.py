"""Read exports of decoded blocks in JSON Lines or Parquet format."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    is_variant_null,
    lit,
    md5,
    monotonically_increasing_id,
    schema_of_variant,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from ledger_metrics import schemas
from ledger_metrics.sources.versioned import VersionedTable

# When enabled, Spark keeps the last value of a duplicate key. Otherwise it treats the line as invalid JSON.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _get_field(document: Column, key: str) -> Column:
    return try_variant_get(document, f"$.{key}", "variant")


def _is_absent(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def _matches_type(value: Column, data_type: DataType) -> Column:
    """Check whether a JSON value is missing, null or of the given type, without coercion (``"7"`` is a string)."""
    if isinstance(data_type, StructType):
        field_checks = (
            _matches_type(_get_field(value, field.name), field.dataType)
            for field in data_type
        )
        matches = reduce(operator.and_, field_checks, _is_object(value))
    elif isinstance(data_type, ArrayType):
        matches = forall(
            value.try_cast("array<variant>"),
            lambda item: _matches_type(item, data_type.elementType),
        )
    else:
        matches = schema_of_variant(value) == data_type.simpleString().upper()
    return coalesce(matches, lit(False)) | _is_absent(value)


def _variant_schema_pattern(data_type: DataType) -> str:
    """Build a regex matching the ``schema_of_variant`` output for a value of this type with no unknown keys."""
    if isinstance(data_type, StructType):
        field_patterns = "|".join(
            f"{field.name}: {_variant_schema_pattern(field.dataType)}"
            for field in data_type
        )
        return f"(VOID|OBJECT<(({field_patterns})(, )?)*>)"
    if isinstance(data_type, ArrayType):
        return f"(VOID|ARRAY<{_variant_schema_pattern(data_type.elementType)}>)"
    return f"(VOID|{data_type.simpleString().upper()})"


def _rejection_reason(text: Column, document: Column) -> Column:
    reason = when(coalesce(trim(text), lit("")) == "", "blank")
    reason = reason.when(document.isNull(), "not_json").when(
        ~_is_object(document), "not_an_object"
    )
    for name in schemas.HEADER.names:
        reason = reason.when(_is_absent(_get_field(document, name)), f"missing_{name}")
    # Fast path: a single schema match accepts almost every line. Only the rest are validated field by field.
    reason = reason.when(
        schema_of_variant(document).rlike(
            rf"\A{_variant_schema_pattern(schemas.RAW_BLOCKS)}\z"
        ),
        None,
    )
    for field in schemas.RAW_BLOCKS:
        reason = reason.when(
            ~_matches_type(_get_field(document, field.name), field.dataType),
            f"bad_{field.name}",
        )
    return reason


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line_text`` into a ``block``, or set a rejection ``reason`` if it is invalid.

    Spark's JSON parser ignores trailing content after the first value. To detect it, each line is
    wrapped in an array that ends with the line's own checksum. The checksum is the second element
    only if the line contains exactly one value.
    """
    text = col("line_text")
    document = col("_document")
    checksum = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), checksum, lit('"]')))
    is_single_value = try_variant_get("_wrapped", "$[1]", "string") == checksum
    return (
        lines_df.withColumn("_wrapped", wrapped)
        .withColumn(
            "_document",
            when(is_single_value, try_variant_get("_wrapped", "$[0]", "variant")),
        )
        .withColumn("reason", _rejection_reason(text, document))
        .withColumn(
            "block", when(col("reason").isNull(), document.try_cast(schemas.RAW_BLOCKS))
        )
        .drop("_wrapped", "_document")
    )


def _read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType | None = None
) -> DataFrame:
    """Read an export. Raise if the path is missing or has no data files, since that is most likely a mistake."""
    try:
        df = spark.read.load(path, file_format, schema, mode="FAILFAST")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ValueError(f"{path} does not exist") from error
    if not df.inputFiles():
        raise ValueError(f"{path} holds no data files")
    return df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a directory of text files. ``line_id`` is unique but not stable across reads."""
    return _read_export(spark, path, "text").select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("line_text")
    )


def read_raw_blocks(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read decoded blocks from a ``parquet`` or ``json`` export, or from a data directory's ``raw_blocks`` table.

    A malformed JSON line fails the read. If an export may contain such lines, use
    ``jobs.dump.load_export``, which strictly validates each line and quarantines invalid ones.
    """
    if file_format not in ("parquet", "json"):
        raise ValueError(
            f"file_format must be 'parquet' or 'json', not {file_format!r}"
        )
    table = VersionedTable(spark, path.rstrip("/"))
    if table.exists():
        return table.read(schemas.RAW_BLOCKS)
    return _read_export(spark, path, file_format, schemas.RAW_BLOCKS).select(
        schemas.RAW_BLOCKS.names
    )

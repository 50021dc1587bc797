"""Schema-driven transforms that flatten a nested DataFrame and normalise its column types, without a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.quoting import identifier
from tripmart.functions.text import has_utc_word, strip_utc
from tripmart.functions.time_text import to_utc_ntz


class NameCollisionError(ValueError):
    """Raised when flattening would produce duplicate column names."""


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the top-level columns whose type is one of ``types``."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def text_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def map_columns(
    df: DataFrame, columns: Collection[str], build_expr: Callable[[str], str]
) -> DataFrame:
    """Apply a SQL expression builder to ``columns``, preserving column order."""
    column_flags = ((identifier(name), name in columns) for name in df.columns)
    return df.selectExpr(
        *(
            f"{build_expr(name)} AS {name}" if is_selected else name
            for name, is_selected in column_flags
        )
    )


def _leaf_paths(struct: StructType) -> Iterator[tuple[str, ...]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in _leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into their leaf columns, preserving column order. Arrays are left unchanged.

    Raises :class:`NameCollisionError` if two flattened names collide under the session's case sensitivity setting.
    """
    paths = list(_leaf_paths(df.schema))
    names = [separator.join(path) for path in paths]
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    name_counts = Counter(name if case_sensitive else name.lower() for name in names)
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise NameCollisionError(
            f"Flattening gives several columns the name {', '.join(duplicates)}."
        )
    return df.selectExpr(*(".".join(map(identifier, path)) for path in paths)).toDF(
        *names
    )


def _to_json_sql(column: str) -> str:
    return f"to_json({column}, map('ignoreNullFields', 'false'))"


def serialize_arrays(df: DataFrame) -> DataFrame:
    """Serialize each array column to a JSON string that round-trips to the same array. Null arrays stay null."""
    return map_columns(df, columns_of_type(df, ArrayType), _to_json_sql)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns. Infinities are preserved."""
    float_columns = columns_of_type(df, FloatType, DoubleType)
    return map_columns(
        df, float_columns, lambda column: f"if(isnan({column}), NULL, {column})"
    )


def _to_raw_type(column: str, data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return f"bigint({column})"
    if isinstance(data_type, FloatType | DoubleType):
        return f"double({column})"
    if isinstance(data_type, BooleanType):
        return f"tinyint({column})"
    if isinstance(data_type, TimestampType):
        return to_utc_ntz(column)
    if isinstance(data_type, DateType | TimestampNTZType):
        return f"CAST({column} AS timestamp_ntz)"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return _to_json_sql(column)
    return f"string({column})"


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast each column to one of the raw layer's types: bigint, double, tinyint, timestamp_ntz or string.

    Booleans become 1 and 0, and NaN becomes null. Decimals and other types become strings, so no precision is lost.
    """
    casts = (
        _to_raw_type(identifier(field.name), field.dataType) for field in df.schema
    )
    return nan_to_null(df).selectExpr(*casts).toDF(*df.columns)


def find_utc_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Return the string columns in which any value contains the word ``UTC``, using one full scan."""
    columns = text_columns(df) if columns is None else columns
    if not columns:
        return []
    utc_flags = df.selectExpr(
        *(f"bool_or({has_utc_word(identifier(name))})" for name in columns)
    ).first()
    return [name for name, has_marker in zip(columns, utc_flags) if has_marker]


def strip_utc_marker(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Remove ``UTC`` from every value in ``columns`` and trim the result. Also matches inside words such as DUTCH."""
    return map_columns(df, columns, strip_utc)

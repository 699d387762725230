"""Type labels used in inventories and the catalog, and string formatting of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CalendarIntervalType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from lakecensus.functions.sql_text import any_of_sql, literal, quote

# Types assessed by the keyword rules and sampled by a first-value inventory.
ASSESSED_TYPES = (StringType, IntegerType, LongType)
CONTAINER_TYPES = (StructType, ArrayType, MapType)


def type_label(dtype: DataType) -> str:
    """The label of a type, such as ``ArrayType(StringType,true)``.

    Everything is labelled nullable, as it is once read from files, so that a frame and its saved
    copy get the same labels.
    """
    if isinstance(dtype, StructType):
        fields = (
            f"StructField({f.name},{type_label(f.dataType)},true)" for f in dtype.fields
        )
        return f"StructType({', '.join(fields)})"
    if isinstance(dtype, ArrayType):
        return f"ArrayType({type_label(dtype.elementType)},true)"
    if isinstance(dtype, MapType):
        return (
            f"MapType({type_label(dtype.keyType)},{type_label(dtype.valueType)},true)"
        )
    if isinstance(dtype, DecimalType):
        return f"DecimalType({dtype.precision},{dtype.scale})"
    return type(dtype).__name__


def is_orderable(dtype: DataType) -> bool:
    """Check whether Spark can sort values of this type."""
    if isinstance(dtype, StructType):
        return all(is_orderable(field.dataType) for field in dtype.fields)
    if isinstance(dtype, ArrayType):
        return is_orderable(dtype.elementType)
    return not isinstance(dtype, (MapType, VariantType, CalendarIntervalType))


def is_assessed(label: str = "data_type") -> Column:
    """Check whether the column ``label`` names a type assessed by the keyword rules."""
    labels = ", ".join(literal(type_cls.__name__) for type_cls in ASSESSED_TYPES)
    return expr(f"{quote(label)} IN ({labels})")


def is_container(label: str = "data_type") -> Column:
    """Check whether the column ``label`` names a struct, array or map type."""
    return expr(
        any_of_sql(
            f"{quote(label)} LIKE '{type_cls.__name__}%'"
            for type_cls in CONTAINER_TYPES
        )
    )


def text_sql(value: str, dtype: DataType) -> str:
    """Return SQL that formats ``value`` as a string, preserving nulls."""
    if dtype == StringType():
        return value
    if isinstance(dtype, BinaryType):
        return f"hex({value})"
    if isinstance(dtype, (FloatType, DoubleType)):
        return _float_text_sql(value, dtype.simpleString())
    return f"CAST({value} AS STRING)"


def _float_text_sql(value: str, sql_type: str) -> str:
    """Return SQL for the shortest round-trip string representation of a floating-point value.

    Before Java 19, a cast emits extra digits in scientific notation (2e23 as
    1.9999999999999998E23), which would make samples depend on the cluster's Java version.
    """
    cast_sql = f"CAST({value} AS STRING)"
    candidates = (
        f"transform(sequence(1, 16), _n -> format_string('%.' || _n || 'E', {value}))"
    )
    shortest = f"get(filter({candidates}, _text -> try_cast(_text AS {sql_type}) = {value}), 0)"
    normalized = f"regexp_replace({shortest}, 'E(?:[+]|(-))0?', 'E$1')"
    scientific_sql = (
        f"if(length({normalized}) < length({cast_sql}), {normalized}, {cast_sql})"
    )
    return f"if(contains({cast_sql}, 'E'), {scientific_sql}, {cast_sql})"

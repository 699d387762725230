"""Schema merging for Avro files. By default, Spark uses the schema of one arbitrary file."""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from lakecensus.sources import files

# Header reads are I/O-bound.
_HEADER_THREADS = 32
# Type promotions allowed by Avro, each ordered from narrowest to widest.
_PROMOTIONS = ((IntegerType(), LongType()), (FloatType(), DoubleType()))


class UnreadableDataset(OSError):
    """Raised when the files are not Avro or their schemas cannot be merged."""


def merged_avro_schema(spark: SparkSession, paths: Sequence[str]) -> StructType:
    """Merge the schemas from all file headers, including nested fields."""
    schemas = avro_schemas(spark, paths)
    if not schemas:
        raise UnreadableDataset("there is no Avro file")
    return reduce(_merge_types, schemas)


def avro_schemas(spark: SparkSession, paths: Sequence[str]) -> list[StructType]:
    """Return the distinct schemas of the files at the given Spark URIs, skipping empty files."""
    with ThreadPoolExecutor(_HEADER_THREADS) as pool:
        schemas = dict.fromkeys(
            filter(None, pool.map(partial(_header_schema, spark), paths))
        )
    parser = getattr(spark._jvm, "org.apache.avro.Schema$Parser")
    converters = getattr(spark._jvm, "org.apache.spark.sql.avro.SchemaConverters")
    try:
        converted = [
            converters.toSqlType(parser().parse(s)).dataType().json() for s in schemas
        ]
        return [
            StructType.fromJson(json.loads(schema_json)) for schema_json in converted
        ]
    except (Py4JJavaError, TypeError, KeyError) as error:
        raise UnreadableDataset(
            "an Avro schema is not a record that Spark can read"
        ) from error


def _header_schema(spark: SparkSession, uri: str) -> str | None:
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, files.uri_to_path(uri))
    stream = filesystem.open(hadoop_path)
    try:
        datum_reader = getattr(
            spark._jvm, "org.apache.avro.generic.GenericDatumReader"
        )()
        reader = getattr(spark._jvm, "org.apache.avro.file.DataFileStream")(
            stream, datum_reader
        )
        return reader.getMetaString("avro.schema")
    except Py4JJavaError as error:
        if filesystem.getFileStatus(hadoop_path).getLen() == 0:
            return None
        raise UnreadableDataset(f"{uri}: {error.java_exception.toString()}") from error
    finally:
        stream.close()


def _merge_types(one: DataType, other: DataType) -> DataType:
    if one == other or isinstance(other, NullType):
        return one
    if isinstance(one, NullType):
        return other
    if isinstance(one, StructType) and isinstance(other, StructType):
        types = {field.name: field.dataType for field in one}
        for field in other:
            types[field.name] = _merge_types(
                types.get(field.name, field.dataType), field.dataType
            )
        return StructType([StructField(*field) for field in types.items()])
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(_merge_types(one.elementType, other.elementType))
    if isinstance(one, MapType) and isinstance(other, MapType):
        return MapType(one.keyType, _merge_types(one.valueType, other.valueType))
    for promotion_chain in _PROMOTIONS:
        if one in promotion_chain and other in promotion_chain:
            return promotion_chain[-1]
    raise UnreadableDataset(
        f"a field is both {one.simpleString()} and {other.simpleString()}"
    )

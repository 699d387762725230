"""Discover datasets under a data lake directory so that unregistered data is inventoried too."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.slots import all_slots
from lakecensus.jobs.lake_report import run_manifest
from lakecensus.jobs.manifest import (
    ALL_ROWS,
    CONCURRENT_SCANS,
    Dataset,
    Manifest,
    load_manifest,
    save_manifest,
)
from lakecensus.operators.frames import constant_frame, union_all
from lakecensus.operators.inventory import Labels
from lakecensus.sources import files
from lakecensus.sources.avro_schemas import avro_schemas
from lakecensus.sources.datasets import FILE_TYPES, dataset_reader, get_read_error_cause
from lakecensus.sources.workspace import materialize

logger = logging.getLogger(__name__)

MIXED_FORMAT = "mixed"


@dataclass(frozen=True)
class DiscoveredDataset:
    """Metadata for a directory that contains data, directly or in ``name=value`` partitions.

    ``own_files`` is a glob for this dataset's files, set if the directory has nested datasets.
    """

    modelled_path: str
    file_type: str
    partition_columns: str
    row_count: int
    fields: int
    personal_fields: int
    own_files: str


def discover_and_report(
    spark: SparkSession,
    root: str,
    output_dir: str,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Crawl ``root``, write ``manifest.yaml`` and its ``report`` into a new ``output_dir``.

    Returns one row per dataset. One that mixes formats is logged and left out of the manifest.
    """
    datasets = find_datasets(spark, root, keywords)
    entries = []
    for dataset in datasets:
        if dataset.file_type == MIXED_FORMAT:
            logger.warning("%s: left out, as it mixes formats", dataset.modelled_path)
        else:
            folder = files.escape_glob(f"{root.rstrip('/')}/{dataset.modelled_path}")
            labels = Labels(modelled_path=dataset.modelled_path)
            entries.append(
                Dataset(dataset.file_type, labels, ALL_ROWS, folder + dataset.own_files)
            )
    manifest_path = f"{output_dir}/manifest.yaml"
    save_manifest(
        spark,
        Manifest(tuple(entries), f"{output_dir}/report", keywords=keywords),
        manifest_path,
    )
    run_manifest(spark, load_manifest(spark, manifest_path))
    return constant_frame(
        spark,
        map(astuple, datasets),
        modelled_path="string",
        file_type="string",
        partition_columns="string",
        row_count="bigint",
        fields="bigint",
        personal_fields="bigint",
        own_files="string",
    ).drop("own_files")


def find_datasets(
    spark: SparkSession, root: str, keywords: Keywords = DEFAULT_KEYWORDS
) -> list[DiscoveredDataset]:
    """Recursively find datasets under ``root``, ignoring names that start with ``_`` or ``.``."""
    data_files = materialize(
        _list_data_files(spark, root).sortWithinPartitions("folder"), "data-files"
    )
    folder_stats_df = data_files.groupBy("folder").agg(
        collect_set("file_type").alias("file_types"),
        expr("max(struct(size(partitions), partitions)).partitions AS partitions"),
        F.sum("rows").alias("rows"),
    )
    folder_stats = sorted(folder_stats_df.toLocalIterator())
    parent_dirs = {
        parent for row in folder_stats for parent in PurePosixPath(row.folder).parents
    }
    with ThreadPoolExecutor(CONCURRENT_SCANS) as pool:
        return list(
            pool.map(
                partial(_describe_dataset, data_files, parent_dirs, keywords),
                folder_stats,
            )
        )


def _list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """List non-hidden, non-empty files with their format, dataset directory and partition columns.

    Each format's reader scans all files with a placeholder schema and skips those it cannot read.
    This detects the format from the file contents and opens the files on the executors.
    """
    options = {"recursiveFileLookup": True, "ignoreCorruptFiles": True}
    row_counts_df = union_all(
        dataset_reader(spark, file_type)
        .load(files.escape_glob(root), schema="_unused INT", **options)
        .groupBy(col("_metadata.file_path").alias("uri"))
        .agg(count("*").alias("rows"), lit(file_type).alias("file_type"))
        for file_type in FILE_TYPES
    )
    filesystem, root_path = files.resolve_hadoop_path(spark, root)
    depth = filesystem.makeQualified(root_path).depth()
    relative_dir = regexp_replace(
        "uri", f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}|/[^/]*$", ""
    )
    partition_dirs = regexp_extract("within", "((?:/[^/=]+=[^/]*)*)$", 1)
    return (
        row_counts_df.withColumn(
            "within", url_decode(replace(relative_dir, lit("+"), lit("%2B")))
        )
        .filter(~col("within").rlike("/[_.]") & ~col("uri").rlike("/[_.][^/]*$"))
        .select(
            "uri",
            "rows",
            "file_type",
            regexp_replace("within", "(/[^/=]+=[^/]*)+$|^/", "").alias("folder"),
            regexp_extract_all(partition_dirs, lit("/([^/=]+)=")).alias("partitions"),
        )
    )


def _describe_dataset(
    data_files: DataFrame, holders: set[PurePosixPath], keywords: Keywords, found: Row
) -> DiscoveredDataset:
    file_rows = (
        data_files.filter(col("folder") == found.folder)
        .select("file_type", "uri")
        .collect()
    )
    avro_uris, parquet_uris = (
        [row.uri for row in file_rows if row.file_type == t]
        for t in ("avro", "parquet")
    )
    spark = data_files.sparkSession
    field_paths = {
        slot.path
        for schema in [
            *avro_schemas(spark, avro_uris),
            *_read_parquet_schemas(spark, parquet_uris),
        ]
        for slot in all_slots(schema)
        if slot.is_field and slot.route[0] not in found.partitions
    }
    file_glob = ""
    if PurePosixPath(found.folder) in holders:
        names = (
            files.escape_glob(PurePosixPath(files.uri_to_path(row.uri)).name)
            for row in file_rows
        )
        file_glob = "/*=*" if found.partitions else "/{" + ",".join(names) + "}"
    return DiscoveredDataset(
        found.folder,
        MIXED_FORMAT if len(found.file_types) > 1 else found.file_types[0],
        ",".join(found.partitions),
        found.rows,
        len(field_paths),
        sum(map(keywords.matches, field_paths)),
        file_glob,
    )


def _read_parquet_schemas(spark: SparkSession, uris: list[str]) -> list[StructType]:
    """Return the files' merged schema, or multiple schemas if their types conflict."""
    if not uris:
        return []
    try:
        paths = (files.escape_glob(files.uri_to_path(uri)) for uri in uris)
        return [spark.read.parquet(*paths, mergeSchema=True).schema]
    except Exception as error:
        if (cause := get_read_error_cause(error)) is None:
            raise
        if len(uris) == 1:
            logger.error("%s: its fields are not counted: %s", uris[0], cause)
            return []
        middle = len(uris) // 2
        return _read_parquet_schemas(spark, uris[:middle]) + _read_parquet_schemas(
            spark, uris[middle:]
        )

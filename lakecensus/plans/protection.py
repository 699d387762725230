"""Pseudonymization of flagged fields and re-identification risk in unflagged fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.operators.frames import union_all
from lakecensus.operators.partitioning import repartition_small_input
from lakecensus.operators.pseudonyms import audit_copy, pseudonymize
from lakecensus.operators.reidentification import assess_reidentification_risk
from lakecensus.plans.tables import read_table
from lakecensus.sources.workspace import output_folder

NESTED_DATASETS = ("booking_messages", "loyalty_members", "checkin_records")
# This key is publicly known and for demos only. Pass a secret key for real data.
DEMO_SECRET = "demo-key"


def pseudonymized_copy(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    secret: str = DEMO_SECRET,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Write each nested dataset with flagged values pseudonymized and return a per-path audit."""
    folder = output_dir or output_folder(spark, "pseudonymized")
    audits = []
    for name in NESTED_DATASETS:
        source_df = read_table(spark, lake_dir, name)
        path = f"{folder}/{name}"
        pseudonymized_df = pseudonymize(
            repartition_small_input(source_df), secret, keywords
        )
        pseudonymized_df.write.mode("overwrite").parquet(path)
        audit = audit_copy(
            source_df, spark.read.schema(source_df.schema).parquet(path), keywords
        )
        audits.append(audit.select(lit(name).alias("table_name"), "*"))
    return union_all(audits)


def reidentification_risk(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Assess which combinations of up to three unflagged fields can re-identify members."""
    return assess_reidentification_risk(
        read_table(spark, lake_dir, "loyalty_members"), left_out=["member_id"]
    )

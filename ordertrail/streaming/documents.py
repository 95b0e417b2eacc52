"""Streaming ingestion of exported document files into the raw store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ordertrail.functions.documents import iso_date
from ordertrail.sources.collections import KEY, parse_lines
from ordertrail.streaming.runner import start

_STORED_SCHEMA = (
    "line_id bigint, collection_name string, doc_id string, updated_at timestamp_ntz, "
    "doc_json string, quarantined string"
)


def start_document_load(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each streamed line in full, exactly once, to the raw store or its quarantine."""
    parsed = parse_lines(lines).select(
        "line_id",
        "collection_name",
        col(KEY).alias("doc_id"),
        iso_date(col("document")["updated_at"]).alias("updated_at"),
        "doc_json",
        col(KEY).isNull().alias("quarantined"),
    )
    writer = parsed.writeStream.format("parquet").partitionBy("quarantined")
    return start(
        lines.sparkSession, writer.option("path", f"{folder}/lines"), folder, interval
    )


def read_loaded_documents(
    spark: SparkSession, folder: str, quarantined: bool = False
) -> DataFrame:
    """Read the valid documents loaded so far, or the invalid lines if `quarantined` is set."""
    stored = spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/lines")
    return stored.filter(col("quarantined") == str(quarantined).lower()).drop(
        "quarantined"
    )

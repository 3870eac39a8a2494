"""Jobs that load temperature CSV files and upsert their revisions into the temperature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from lagline.operators.ordering import SeriesSpec, top_k_per_group, with_positions
from lagline.plans import job
from lagline.schemas import TEMPERATURE_CSV_SCHEMA, TEMPERATURE_MEASURES
from lagline.session import resolve_output_dir
from lagline.sources.csv_lines import (
    select_valid_rows,
    parse_and_quarantine,
    read_lines,
    with_header_check,
)
from lagline.sources.tables import read_distinct, read_table
from lagline.sources.versioned import VersionedTable

FILE_LINE_SERIES = SeriesSpec(("file_id",), ("dt", "line_no"), null_keys=False)
MONTH_KEYS = ("zone_id", "dt")
# When a month has several revisions, keep the one that sorts highest by these columns.
PRECEDENCE_COLUMNS = ("published_on", "file_id", "line_no")


@job
def temperature_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: bool = False,
) -> DataFrame:
    """Load valid temperature lines, numbered in time order per file. Malformed lines are written to ``quarantine``.

    If ``csv_files`` is set, ``data_dir`` contains the raw CSV files and each file is treated as a separate zone.
    A file is quarantined entirely if its header does not match the expected column names and order.
    """
    output_path = resolve_output_dir(spark, output_dir, "temperature_csv_load")
    if csv_files:
        lines = with_header_check(
            read_lines(spark, data_dir), ["dt", *TEMPERATURE_MEASURES]
        )
        lines = lines.withColumn("zone_id", col("file_id"))
    else:
        lines = read_table(spark, data_dir, "temperature_lines")
    valid_rows = with_positions(
        select_valid_rows(
            parse_and_quarantine(lines, TEMPERATURE_CSV_SCHEMA, output_path)
        ),
        FILE_LINE_SERIES,
    )
    return valid_rows.select(
        "file_id", "line_no", *MONTH_KEYS, "pos", *TEMPERATURE_MEASURES
    )


@job
def temperature_revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised and new months into a stored copy of ``temperatures``, keeping the latest publication.

    Stored rows record their provenance, so the merge is idempotent and independent of file order. Months added
    to ``temperatures`` later are also copied in. Malformed lines are written to ``quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir, "temperature_revision_merge")
    lines = parse_and_quarantine(
        read_table(spark, data_dir, "temperature_lines"),
        TEMPERATURE_CSV_SCHEMA,
        output_path,
    )
    revisions = select_valid_rows(lines).withColumn("in_original", lit(False))
    precedence_expr = f"struct({', '.join(PRECEDENCE_COLUMNS)})"
    merge_exprs = {
        name: f"max_by({name}, {precedence_expr})"
        for name in (*PRECEDENCE_COLUMNS, *TEMPERATURE_MEASURES)
    }
    table = VersionedTable(
        spark,
        f"{output_path}/temperatures",
        revisions.schema,
        MONTH_KEYS,
        merge_exprs | {"in_original": "max(in_original)"},
    )

    original_rows = read_distinct(spark, data_dir, "temperatures").withColumn(
        "in_original", lit(True)
    )
    new_original_rows = original_rows.join(
        table.read().where("in_original"), list(MONTH_KEYS), "anti"
    )
    table.append(
        new_original_rows.unionByName(revisions.limit(0), allowMissingColumns=True),
        table.next_version,
    )
    latest_revisions = top_k_per_group(
        revisions, MONTH_KEYS, list(map(desc, PRECEDENCE_COLUMNS))
    )
    table.append(
        latest_revisions.join(table.read(), [*MONTH_KEYS, *PRECEDENCE_COLUMNS], "anti"),
        table.next_version,
    )

    change_type = "CASE WHEN file_id IS NULL THEN 'kept' WHEN in_original THEN 'updated' ELSE 'inserted' END"
    return table.read().selectExpr(
        *MONTH_KEYS, *TEMPERATURE_MEASURES, f"{change_type} AS change_type", "file_id"
    )

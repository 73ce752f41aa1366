"""Erasure of deleted customers' personal data, which the PII-safe views only hide."""

import hashlib
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, isnull, lit, when, xxhash64

from curbside.operators.rows import union_by_name
from curbside.operators.skew import lookup_join
from curbside.session import run_concurrently, materialize
from curbside.sources.inputs import read_table
from curbside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Columns set to null in an erased customer's rows. No metric depends on any of them.
ERASED_COLUMNS = {
    "fleet_customer": ("full_name", "email", "phone"),
    "order_header": ("customer_id",),
    "order_change": ("customer_id",),
    "order_request": ("customer_id",),
    "review": ("customer_id", "review_text"),
    "review_change": ("customer_id", "review_text"),
}


class IncompleteErasureError(RuntimeError):
    """A redacted copy has the wrong row count or still contains values that should be erased."""


def erase_personal_data(df: DataFrame, name: str, erased_ids: DataFrame) -> DataFrame:
    """Set table `name`'s PII columns to null for customers in `erased_ids`, keeping all rows."""
    flagged = lookup_join(
        df, erased_ids.withColumn("is_erased", lit(True)), ["customer_id"], "left"
    )
    redacted_cols = {
        col: when(isnull("is_erased"), F.col(col)) for col in ERASED_COLUMNS[name]
    }
    return flagged.withColumns(redacted_cols).select(*df.columns)


def count_erasable_values(df: DataFrame, name: str, erased_ids: DataFrame) -> DataFrame:
    """Count rows and non-null PII values (`cleared_cells`) per erased customer in the table."""
    return (
        lookup_join(df, erased_ids, ["customer_id"], "left_semi")
        .groupBy("customer_id", lit(name).alias("table_name"))
        .agg(
            count("*").alias("rows_cnt"),
            sum(map(count, ERASED_COLUMNS[name])).alias("cleared_cells"),
        )
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the six tables with customer data, erasing deleted customers' PII; return the receipt.

    Values are erased before writing, so they never reach any version of a copy. Tables with
    unchanged inputs are skipped. If customers were deleted after an earlier run, that run's
    directories still contain their data. These are listed in `erasure_leftovers` for expiry.
    """
    warehouse = Warehouse(spark, output_dir)
    sources = {name: read_table(spark, data_dir, name) for name in ERASED_COLUMNS}
    erased_ids = materialize(
        sources["fleet_customer"].filter("is_deleted").select("customer_id")
    )
    erased_digest = erased_ids.agg(bit_xor(xxhash64("customer_id"))).first()[0]

    def write_redacted_copy(name: str) -> list[str]:
        source = sources[name]
        target = warehouse.table(f"erased/{name}")
        source_count = source.count()

        def validate_erasure(written: DataFrame) -> None:
            remaining = count_erasable_values(written, name, erased_ids).filter(
                "cleared_cells > 0"
            )
            if written.count() != source_count or not remaining.isEmpty():
                raise IncompleteErasureError(name)

        input_state = repr((erased_digest, source_count, sorted(source.inputFiles())))
        fingerprint = hashlib.sha256(input_state.encode()).hexdigest()
        if target.version().position != fingerprint:
            target.replace(
                erase_personal_data(source, name, erased_ids),
                None,
                fingerprint,
                validate_erasure,
            )
        return target.superseded_folders()

    paths_by_table = run_concurrently(
        spark, *(partial(write_redacted_copy, name) for name in sources)
    )
    if stale_paths := [(path,) for paths in paths_by_table for path in paths]:
        warehouse.store(
            "erasure_leftovers", spark.createDataFrame(stale_paths, "folder string")
        )
        log.warning(
            "The erasure is complete once the folders in erasure_leftovers are expired"
        )
    receipt = union_by_name(
        count_erasable_values(df, name, erased_ids) for name, df in sources.items()
    )
    return warehouse.store("erasure_receipt", receipt)

"""Jobs that parse product service responses and upsert them into the product catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_keys,
    parse_json,
    raise_error,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from larder.columns import LABEL, RAW_INPUTS
from larder.functions.json_values import try_cast_variant
from larder.functions.numbers import sum_if
from larder.functions.scans import is_valid_barcode
from larder.functions.text import null_to_empty, trim_whitespace
from larder.operators import leakage
from larder.operators.joins import lookup_join, repartition_if_small
from larder.operators.ranking import first_per_group
from larder.operators.reshaping import union_all
from larder.plans.common import resolve_output_folder, publish
from larder.sources.product_responses import (
    OUTCOME_COLUMNS,
    flatten_responses,
    is_found,
    with_outcome,
)
from larder.sources.products import flatten_documents
from larder.sources.search_pages import explode_page_entries
from larder.sources.store import StoredTable
from larder.sources.tables import read_with_source_schema, read_table
from larder.sources.workspace import checkpoint, materialize

RECORD_COLUMNS = ("code", *RAW_INPUTS, "data_sparse")


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product service response as found, not found or unavailable, with a reason.

    Only a 404 or the service's own status 0 means that a product is unknown. Timeouts, other errors
    and malformed bodies are 'unavailable', so an outage is never mistaken for a missing product.
    """
    responses_df = with_outcome(_read_responses(spark, data_dir))
    return responses_df.select("response_id", "barcode", *OUTCOME_COLUMNS).distinct()


def parse_product_responses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse successful product lookups into raw serving rows, one per response.

    Numeric strings are cast to numbers, energy comes from the kcal field, and missing tags fall
    back to the printed ingredients. Failed responses go to ``unavailable_responses`` for retry.
    """
    is_unavailable = col("outcome") == "unavailable"
    flattened_df = flatten_responses(_read_responses(spark, data_dir))
    responses_df = materialize(
        flattened_df.withColumn("body", when(is_unavailable, col("body"))).distinct()
    )
    failed_df = responses_df.filter(is_unavailable).drop(
        *RECORD_COLUMNS, "outcome", "service_status"
    )
    publish(failed_df, output, "unavailable_responses")
    found_df = responses_df.filter(is_found()).withColumnRenamed("barcode", "code")
    return found_df.select("response_id", *RECORD_COLUMNS)


def strip_leaking_fields(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Remove the catalog's class and grade fields from found payloads, keeping all other fields.

    These fields would leak the target to a model. Each payload is re-parsed before it is written
    to ``stripped_payloads``, and the job fails if any leaking key remains.
    """
    found_df = with_outcome(
        _read_responses(spark, data_dir), leakage.JSON_OBJECT_TYPE
    ).filter(is_found())
    sanitized_df = found_df.withColumn(
        "kept", leakage.drop_leaking_keys(col("product"))
    )
    payloads_df = sanitized_df.select(
        "response_id",
        leakage.find_leaking_keys(col("product")).alias("removed_fields"),
        sort_array(map_keys("kept")).alias("kept_fields"),
        to_json("kept").alias("product_json"),
    )
    leaked_keys = leakage.find_leaking_keys(
        try_cast_variant(parse_json("product_json"), leakage.JSON_OBJECT_TYPE)
    )
    leak_error = raise_error(
        concat(lit("a leaking key survived in response "), "response_id")
    )
    validated_json = when(size(leaked_keys) == 0, col("product_json")).otherwise(
        leak_error
    )
    stripped_df = payloads_df.distinct().withColumn("product_json", validated_json)
    return publish(stripped_df, output, "stripped_payloads")


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per source with class or grade fields that must never become features.

    A JSON record is counted if it has the key, and a table row if the value is non-null. The
    training label of ``raw_products`` is exempt. Sources without leakage produce no rows.
    """

    def read_leaking_fields(name: str, allowed: tuple[str, ...] = ()) -> DataFrame:
        df = read_with_source_schema(spark, data_dir, name)
        return df.select(leakage.non_null_leaking_columns(df, allowed).alias("fields"))

    leaking_fields = leakage.find_leaking_keys(col("product")).alias("fields")
    entries_df = explode_page_entries(
        repartition_if_small(read_table(spark, data_dir, "search_pages"))
    )
    hits_df = entries_df.select(
        try_cast_variant("hit", leakage.JSON_OBJECT_TYPE).alias("product")
    )
    found_df = with_outcome(
        _read_responses(spark, data_dir), leakage.JSON_OBJECT_TYPE
    ).filter(is_found())
    sources = {
        "search_pages": hits_df.filter(isnotnull("product")).select(leaking_fields),
        "product_responses": found_df.select("response_id", leaking_fields).distinct(),
        "product_docs": read_leaking_fields("product_docs"),
        "raw_products": read_leaking_fields("raw_products", (LABEL,)),
    }
    # Append a null sentinel to every record, so its count is the source's total record count.
    field_name = explode(array_append("fields", lit(None).cast("string"))).alias(
        "field_name"
    )
    exploded_dfs = (
        df.select(lit(name).alias("source_name"), field_name)
        for name, df in sources.items()
    )
    counts_df = checkpoint(
        union_all(exploded_dfs).groupBy("source_name", "field_name").count()
    )
    totals_df = counts_df.filter("field_name IS NULL").selectExpr(
        "source_name", "count AS total_records"
    )
    leaks_df = counts_df.filter("field_name IS NOT NULL").withColumnRenamed(
        "count", "carrying_records"
    )
    return leaks_df.join(broadcast(totals_df), "source_name")


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest record for each barcode into the ``catalog`` table and return it.

    The table is initialised from the ``product_docs`` snapshot. A barcode's latest successful
    lookup then replaces its whole record, and ``origin`` marks it as snapshot, inserted or updated.
    Failed lookups delete nothing, and late or duplicate responses never overwrite a newer record.
    """
    catalog = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/catalog", ["code"]
    )
    if not catalog.exists():
        snapshot_df = flatten_documents(
            read_table(spark, data_dir, "product_docs")
        ).select(
            *RECORD_COLUMNS,
            lit("snapshot").alias("origin"),
            lit(None).cast("bigint").alias("response_id"),
            lit(None).cast("timestamp").alias("fetched_at"),
        )
        catalog.replace(leakage.check_no_leakage(snapshot_df))
    upsert_responses(catalog, _read_responses(spark, data_dir))
    return catalog.read()


def get_latest_records(responses_df: DataFrame) -> DataFrame:
    """Return the raw record from the most recent successful lookup of each barcode."""
    found_df = (
        flatten_responses(responses_df)
        .filter(is_found())
        .withColumnRenamed("barcode", "code")
    )
    records_df = found_df.select(*RECORD_COLUMNS, "response_id", "fetched_at")
    return first_per_group(
        records_df, ["code"], [desc("fetched_at"), desc("response_id")]
    )


def upsert_responses(catalog: StoredTable, responses_df: DataFrame) -> None:
    """Upsert only records newer than the catalog's, so replays and out-of-order data are safe."""
    version = struct("fetched_at", "response_id")
    existing_df = catalog.read().select("code", "origin", version.alias("held_age"))
    joined_df = get_latest_records(responses_df).join(existing_df, "code", "left")
    updates_df = joined_df.filter(
        isnull("held_age.fetched_at") | (version > col("held_age"))
    )
    origin = when(col("origin").isin("snapshot", "updated"), "updated").otherwise(
        "inserted"
    )
    catalog.upsert(
        updates_df.select(
            *RECORD_COLUMNS, origin.alias("origin"), "response_id", "fetched_at"
        )
    )


def barcode_list_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scorable rows in each submitted barcode list, and the failed rows by reason.

    After trimming, a row is blank, invalid (not 6 to 14 digits), not found in the catalog, or
    found. The totals tell the submitter what to expect before any model runs.
    """
    requests_df = read_table(spark, data_dir, "barcode_requests")
    code = col("code")
    counts_df = requests_df.groupBy(
        "list_id", trim_whitespace(null_to_empty("barcode")).alias("code")
    ).count()
    catalog_df = read_table(spark, data_dir, "product_docs").select(
        code, lit(True).alias("known")
    )
    is_valid = is_valid_barcode(code)
    in_catalog = isnotnull("known")

    def count_rows(condition: Column, name: str) -> Column:
        return sum_if(condition, "count").alias(name)

    return (
        lookup_join(counts_df, catalog_df, ["code"])
        .groupBy("list_id")
        .agg(
            F.sum("count").alias("submitted"),
            count_rows(code == "", "blank_rows"),
            count_rows((code != "") & ~is_valid, "invalid_rows"),
            count_rows(is_valid & ~in_catalog, "not_found_rows"),
            count_rows(is_valid & in_catalog, "found_rows"),
            count_rows((code != "") & ~(is_valid & in_catalog), "failed_rows"),
            count_if(is_valid & in_catalog).alias("distinct_products"),
        )
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses without deduplicating, which is cheaper to do after parsing the bodies."""
    return repartition_if_small(read_table(spark, data_dir, "product_responses"))

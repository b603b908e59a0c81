"""Parse product service responses. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from larder.functions import scans
from larder.functions.json_values import json_number, with_json_object
from larder.sources import products

OUTCOME_COLUMNS = ("outcome", "reason", "service_status")

_PRODUCT_SCHEMA = (
    f"struct<brands string, ingredients_text string, {products.SHARED_JSON_FIELDS}>"
)


def is_found() -> Column:
    return col("outcome") == "found"


def with_outcome(
    responses_df: DataFrame, product_schema: str = "struct<code string>"
) -> DataFrame:
    """Add ``outcome``, ``reason``, ``service_status`` and ``product`` (as ``product_schema``).

    Only an explicit not-found response counts as 'not_found', so that an outage is never mistaken
    for a missing product.
    """
    http_status = col("http_status")
    body = when(http_status == scans.HTTP_OK, col("body"))
    parsed_df = with_json_object(
        responses_df, body, "answer", f"status variant, product {product_schema}"
    )
    body_status = json_number("answer.status")
    reason = (
        when(http_status.isNull(), "timeout")
        .when(http_status == scans.HTTP_NOT_FOUND, "http_404")
        .when(http_status != scans.HTTP_OK, "http_error")
        .when(isnull("answer"), "bad_body")
        .when(body_status == 0, "status_0")
        .when((body_status == 1) & isnotnull("answer.product"), "ok")
        .otherwise("bad_shape")
    )

    def map_outcome(found: object, not_found: object, unavailable: object) -> Column:
        return (
            when(col("reason") == "ok", found)
            .when(col("reason").isin("http_404", "status_0"), not_found)
            .otherwise(unavailable)
        )

    return parsed_df.withColumn("reason", reason).select(
        *responses_df.columns,
        map_outcome("found", "not_found", "unavailable").alias("outcome"),
        "reason",
        map_outcome(
            scans.HTTP_OK, scans.HTTP_NOT_FOUND, scans.HTTP_SERVICE_UNAVAILABLE
        ).alias("service_status"),
        "answer.product",
    )


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Add the outcome, raw input columns and ``data_sparse`` to each response.

    The raw inputs and ``data_sparse`` are only meaningful when the product was found.
    """
    product = col("product")
    flattened_df = with_outcome(responses_df, _PRODUCT_SCHEMA).select(
        *responses_df.columns,
        *OUTCOME_COLUMNS,
        *products.extract_serving_texts(product),
        *products.extract_measures(product),
    )
    return flattened_df.withColumn("data_sparse", products.is_stub())

"""The full feature pipeline as one fitted object that can be saved and applied to cleaned data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, lit

from larder.columns import BRANDS, UNKNOWN
from larder.features.frequencies import FrequencyEncoder
from larder.features.numeric import NumericFeatures
from larder.features.ratios import with_row_features
from larder.features.text import TEXT_COMPONENTS, TextComponents
from larder.operators.cleaning import ensure_input_columns
from larder.operators.joins import lookup_join
from larder.session import run_concurrently
from larder.sources.workspace import materialize

NUMERIC_PREFIX = "num__"
BRAND_FEATURE = "brand_freq__brands_freq"
TAG_FEATURE = "cat_tagfreq__categories_tags_tagfreq"
TEXT_PREFIX = "text__truncatedsvd"

_STEP_TYPES = {
    "numeric": NumericFeatures,
    "brands": FrequencyEncoder,
    "tags": FrequencyEncoder,
    "text": TextComponents,
}


@dataclass(frozen=True)
class Featurizer:
    """Builds numeric features, plus optional brand and tag frequencies and text components.

    Features depend only on the model input columns, never on identifiers or the label.
    """

    numeric: NumericFeatures
    brands: FrequencyEncoder | None = None
    tags: FrequencyEncoder | None = None
    text: TextComponents | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        stop_words: Sequence[str] = (),
        *,
        include_text: bool = True,
        include_frequencies: bool = True,
        text_components: int = TEXT_COMPONENTS,
    ) -> Featurizer:
        """Fit the steps concurrently. Each rescans ``rows``, so pass a materialized DataFrame."""
        inputs = _select_model_inputs(rows)
        fit_tasks = {"numeric": lambda: NumericFeatures.fit(inputs)}
        if include_frequencies:
            fit_tasks["brands"] = lambda: FrequencyEncoder.of_values(inputs, "_brand")
            fit_tasks["tags"] = lambda: FrequencyEncoder.of_tags(inputs, "category")
        if include_text:
            fit_tasks["text"] = lambda: TextComponents.fit(
                inputs, stop_words, text_components
            )
        return cls(
            **dict(
                zip(
                    fit_tasks,
                    run_concurrently(rows.sparkSession, *fit_tasks.values()),
                    strict=True,
                )
            )
        )

    def narrowed(self, *, include_text: bool, include_frequencies: bool) -> Featurizer:
        """Return a featurizer with only the selected steps. They are independent, so no refit."""
        featurizer = self if include_text else replace(self, text=None)
        return (
            featurizer
            if include_frequencies
            else replace(featurizer, brands=None, tags=None)
        )

    @property
    def names(self) -> list[str]:
        """Feature names, in feature vector order."""
        names = [NUMERIC_PREFIX + feature for feature in self.numeric.kept]
        if self.brands:
            names += [BRAND_FEATURE, TAG_FEATURE]
        if self.text:
            names += [
                f"{TEXT_PREFIX}{component}" for component in range(self.text.size)
            ]
        return names

    @property
    def blocks(self) -> list[str]:
        """The columns that :meth:`transform` adds."""
        frequency_cols = ["brand_freq", "tag_freq"] if self.brands else []
        return [
            "numeric_features",
            *frequency_cols,
            *(["text_features"] if self.text else []),
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        inputs = _select_model_inputs(rows)
        imputer = self.numeric.imputer
        if self.brands:
            # Combine the per-category lookups so the input is joined on category only once.
            tag_scores = self.tags.tag_scores(inputs, "category", "tag_freq")
            category_lookup = materialize(
                tag_scores.join(imputer.table(), "category", "left")
            )
            encoded_df = lookup_join(inputs, category_lookup, ["category"])
            encoded_df = self.brands.encode_values(
                encoded_df, "_brand", "brand_freq", keyed_like=inputs
            )
        else:
            encoded_df = imputer.with_medians(inputs)
        encoded_df = encoded_df.withColumn("numeric_features", self.numeric.vector())
        if self.text:
            encoded_df = self.text.transform(encoded_df)
        return encoded_df.select(*rows.columns, *self.blocks)

    def vector(self) -> Column:
        """Concatenate the transformed feature columns into one array, in :attr:`names` order."""
        return concat(
            *(array(b) if b.endswith("_freq") else col(b) for b in self.blocks)
        )

    def save(self, path: str) -> dict:
        steps = {name: step for name in _STEP_TYPES if (step := getattr(self, name))}
        step_metadata = {
            name: step.save(f"{path}/{name}") for name, step in steps.items()
        }
        return {"feature_names": self.names, "steps": step_metadata}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> Featurizer:
        steps = metadata["steps"].items()
        return cls(
            **{
                n: _STEP_TYPES[n].load(spark, f"{path}/{n}", step_metadata)
                for n, step_metadata in steps
            }
        )


def _select_model_inputs(rows: DataFrame) -> DataFrame:
    inputs = with_row_features(ensure_input_columns(rows))
    return inputs.withColumn("_brand", coalesce(BRANDS, lit(UNKNOWN)))

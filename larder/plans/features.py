"""Individual feature engineering steps and the assembled feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, explode, inline, lit

from larder.columns import BRANDS
from larder.features.frequencies import FrequencyEncoder
from larder.features.matrix import Featurizer
from larder.features.numeric import (
    IMPUTED_FEATURES,
    NUMERIC_FEATURES,
    MedianImputer,
    NumericFeatures,
    unpivot_medians,
)
from larder.features.ratios import RATIO_FEATURES, with_row_features
from larder.features.text import TEXT_COMPONENTS, TextComponents, Vocabulary
from larder.operators.medians import compute_approximate_medians
from larder.plans.common import load_clean_rows, live_rows, publish_fitted, stop_words
from larder.session import report
from larder.sources.tables import create_small_table
from larder.sources.workspace import materialize


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive combined text, category key, sugar-to-fiber ratio and saturated share per clean row.

    Fiber is floored at 0.5 g and fat-free food has a share of 0, so no ratio is infinite. Ratios
    use reported values only; null ratios are imputed later like any other feature.
    """
    return _load_training_features(spark, data_dir).select(
        "row_id", "text_all", "category", *RATIO_FEATURES
    )


def category_medians(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit the imputer and return each numeric input's exact median, per category and overall.

    The category key is the full tag string. Its median estimates a missing value far better than
    the overall median, which is kept as the fallback. Saved as ``imputer`` for scoring.
    """
    imputer = MedianImputer.fit(
        _materialize_training_columns(spark, data_dir, "category", *IMPUTED_FEATURES)
    )
    publish_fitted(spark, imputer.save, output, "imputer")
    return imputer.listed()


def category_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the imputer's medians with quantile sketches, within a rank error of 0.2%.

    Needs only one pass and one shuffle, for quick exploration of very large categories.
    """
    grouping_keys = explode(array("category", lit(None)))
    exploded_df = _load_training_features(spark, data_dir).withColumn(
        "category", grouping_keys
    )
    return unpivot_medians(
        compute_approximate_medians(exploded_df, IMPUTED_FEATURES, ["category"])
    )


def impute_live_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in live products using medians fitted on training rows only.

    A null is filled with its category median, falling back to the overall median, and each row
    counts the values imputed each way. A product's result never depends on other live products.
    """
    imputer = MedianImputer.fit(
        _materialize_training_columns(spark, data_dir, "category", *IMPUTED_FEATURES)
    )
    imputed_df = imputer.transform(_load_live_features(spark, data_dir))
    return imputed_df.select("code", *IMPUTED_FEATURES, "from_category", "from_overall")


def numeric_scaling_stats(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each numeric feature's fill value, mean, standard deviation and variance filter flag.

    Statistics are computed after imputation and skew correction (square root of energy, log of
    sugars). Saved as ``numeric_features`` for scoring.
    """
    numeric_features = NumericFeatures.fit(
        _materialize_training_columns(spark, data_dir, "category", *NUMERIC_FEATURES)
    )
    publish_fitted(spark, numeric_features.save, output, "numeric_features")
    return create_small_table(
        spark,
        (
            {"feature_no": i, **scaling._asdict()}
            for i, scaling in enumerate(numeric_features.scalings, 1)
        ),
        "feature string, feature_no int, fill_value double, mean_value double, std_value double, "
        "kept boolean",
    )


def brand_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each live product's brand as its frequency in the training table.

    Brand cardinality is too high for one-hot encoding. A brand not ``seen`` in training gets the
    mean frequency of the training brands.
    """
    encoder = FrequencyEncoder.of_values(load_clean_rows(spark, data_dir), BRANDS)
    encoded_df = encoder.encode_values(live_rows(spark, data_dir), BRANDS, "brand_freq")
    return encoded_df.select("code", BRANDS, "seen", "brand_freq")


def tag_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each live product's category tags as their mean training frequency.

    Exact tag combinations rarely repeat, but individual tags do. Unseen tags are ignored, and a
    product with only unseen tags gets the mean frequency of all training tags.
    """
    encoder = FrequencyEncoder.of_tags(
        _load_training_features(spark, data_dir), "category"
    )
    live_df = _load_live_features(spark, data_dir).select("code", "category")
    return encoder.encode_tags(live_df, "category", "tag_freq").drop("category")


def text_vocabulary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the 500 most frequent unigrams and bigrams in names and ingredients, with their IDF.

    Stop words are removed before bigrams are formed. A term must occur in at least 5 rows and at
    most 95% of rows, since rarer terms are noise and more common ones are not discriminative. Saved
    as ``vocabulary`` for scoring.
    """
    vocabulary = Vocabulary.fit(
        _materialize_training_columns(spark, data_dir, "text_all"),
        stop_words(spark, data_dir),
    )
    publish_fitted(spark, vocabulary.save, output, "vocabulary")
    return create_small_table(
        spark,
        (
            {"term_rank": rank, **entry._asdict()}
            for rank, entry in enumerate(vocabulary.terms, 1)
        ),
        "term string, term_rank int, occurrences bigint, document_count bigint, idf double",
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each clean row's vocabulary terms.

    A weight is the term count times its IDF. Normalization keeps long ingredient lists from
    outweighing short ones. A document with no vocabulary terms produces no rows.
    """
    documents_df = _materialize_training_columns(spark, data_dir, "row_id", "text_all")
    vocabulary = Vocabulary.fit(documents_df, stop_words(spark, data_dir))
    term_entries = inline(arrays_zip("term_ids", "term_counts", "term_weights"))
    tfidf_df = vocabulary.transform(documents_df)
    exploded_df = tfidf_df.select(
        "row_id", term_entries.alias("term", "term_count", "weight")
    )
    return exploded_df.withColumn("term", vocabulary.term_of(col("term")))


def text_components(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    components: int = TEXT_COMPONENTS,
) -> DataFrame:
    """Fit the top SVD components of the TF-IDF matrix and return their explained variance.

    They reduce hundreds of sparse columns to a few dense ones, and ``top_terms`` helps interpret
    each component. Saved as ``text_components`` for scoring.
    """
    documents_df = _materialize_training_columns(spark, data_dir, "text_all")
    text_model = TextComponents.fit(
        documents_df, stop_words(spark, data_dir), components
    )
    publish_fitted(spark, text_model.save, output, "text_components")
    variance_ratios = text_model.explained_shares
    return create_small_table(
        spark,
        (
            (
                i + 1,
                text_model.singular_values[i],
                variance_ratios[i],
                cumulative_ratio,
                text_model.top_terms(i),
            )
            for i, cumulative_ratio in enumerate(variance_ratios.cumsum().clip(max=1))
        ),
        "component int, singular_value double, explained_share double, cumulative_share double, "
        "top_terms array<string>",
    )


def build_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    include_text: bool = True,
    include_frequencies: bool = True,
) -> DataFrame:
    """Transform the clean table into scaled numeric, frequency-encoded and text component features.

    A row normally has 17 + 2 + 25 values, all finite. The fitted steps are saved as ``featurizer``
    with the feature names in matrix order, so that new rows can be transformed without refitting.
    """
    clean_df = materialize(load_clean_rows(spark, data_dir))
    featurizer = Featurizer.fit(
        clean_df,
        stop_words(spark, data_dir),
        include_text=include_text,
        include_frequencies=include_frequencies,
    )
    publish_fitted(spark, featurizer.save, output, "featurizer")
    report("feature matrix", feature_names=featurizer.names)
    return featurizer.transform(clean_df).select("row_id", *featurizer.blocks)


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_row_features(load_clean_rows(spark, data_dir))


def _load_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_row_features(live_rows(spark, data_dir))


def _materialize_training_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given training columns for a step that reads them more than once."""
    return materialize(_load_training_features(spark, data_dir).select(*columns))

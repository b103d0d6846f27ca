"""Vocabularies, level lookups and encoding for categorical features.

A low-cardinality feature stores its levels in a list that is inlined into an expression. A high-cardinality feature
stores them in a table of ``level`` and ``value`` that is only accessed through joins. Both give the same results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, concat, expr

from rosterlens.functions.text import recode
from rosterlens.operators.joins import salted_join
from rosterlens.operators.positions import number_rows
from rosterlens.operators.reshaping import to_long
from rosterlens.workspace import materialize

# Maximum number of levels to store in a list and to broadcast as a table, respectively.
LISTED_LEVELS, BROADCAST_LEVELS = 64, 50_000

# Maps each feature to its ordered levels. In a table, ``value`` is the level's 0-based index.
Vocabulary = Mapping[str, Sequence[str] | DataFrame]


def learn_vocabulary(df: DataFrame, features: Sequence[str]) -> Vocabulary:
    """Return the distinct non-null levels of each feature in ascending code point order."""
    levels = (
        to_long(df, features, ("feature", "level"), "string")
        .filter("level IS NOT NULL")
        .distinct()
    )
    level_rows, tables = levels.take(LISTED_LEVELS + 1), {}
    if len(level_rows) > LISTED_LEVELS:
        indexed_df = materialize(
            number_rows(levels, "value", order=["level"], by=["feature"], start=0)
        )
        for (name,) in (
            indexed_df.filter(col("value") == LISTED_LEVELS).select("feature").collect()
        ):
            tables[name] = indexed_df.filter(col("feature") == name).select(
                "level", "value"
            )
        level_rows = (
            indexed_df.filter(~col("feature").isin(list(tables)))
            .select("feature", "level")
            .collect()
        )
    return {
        name: sorted(level for feature, level in level_rows if feature == name)
        for name in features
    } | tables


def vocabulary_sizes(vocabulary: Vocabulary) -> list[int]:
    """Return the number of levels for each feature."""
    return [
        levels.count() if isinstance(levels, DataFrame) else len(levels)
        for levels in vocabulary.values()
    ]


def map_levels(
    df: DataFrame, mappings: Mapping[str, Mapping | DataFrame], value_type: str
) -> tuple[DataFrame, list[str]]:
    """Add a column of mapped values per feature, null if unmapped. Return the DataFrame and the new column names."""
    output_cols = [f"_value_{index}" for index in range(len(mappings))]
    for output_col, (feature, mapping) in zip(output_cols, mappings.items()):
        if not isinstance(mapping, DataFrame):
            df = df.withColumn(output_col, recode(feature, mapping).cast(value_type))
            continue
        lookup_df = mapping.select(
            col("level").alias(feature), col("value").cast(value_type).alias(output_col)
        )
        if mapping.count() <= BROADCAST_LEVELS:
            df = df.join(broadcast(lookup_df), feature, "left")
        else:
            # A stream cannot be sampled for hot keys, but its micro-batches are bounded in size.
            df = salted_join(
                df, lookup_df, feature, "left", hot={} if df.isStreaming else None
            )
    return df, output_cols


def with_level_indices(
    df: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, list[str]]:
    """Map each level to its index in the feature's vocabulary using :func:`map_levels`."""
    level_indices = {
        feature: (
            levels
            if isinstance(levels, DataFrame)
            else {level: index for index, level in enumerate(levels)}
        )
        for feature, levels in vocabulary.items()
    }
    return map_levels(df, level_indices, "int")


def one_hot_encode(df: DataFrame, vocabulary: Vocabulary, output_col: str) -> DataFrame:
    """Add an array column with a 0/1 indicator per vocabulary entry. Null or unknown levels encode as all zeros."""
    indexed_df, index_cols = with_level_indices(df, vocabulary)
    one_hot_arrays = [
        coalesce(
            expr(
                f"concat(array_repeat(0, {index_col}), array(1), array_repeat(0, {num_levels - 1} - {index_col}))"
            ),
            expr(f"array_repeat(0, {num_levels})"),
        )
        for index_col, num_levels in zip(index_cols, vocabulary_sizes(vocabulary))
    ]
    return indexed_df.select(*df.columns, concat(*one_hot_arrays).alias(output_col))

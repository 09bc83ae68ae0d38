"""Detection of co-moving currency pairs and currency blocs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count

from ratehouse.operators.components import find_component_roots
from ratehouse.operators.lookups import salted_join
from ratehouse.operators.similarity import (
    LshConfig,
    find_similar_pairs,
    find_similarity_edges,
)
from ratehouse.operators.vectors import build_return_vectors
from ratehouse.schemas import STAGE_RATES
from ratehouse.sources.datasets import read_table

# Minimum cosine similarity between two currencies' returns for them to count as co-moving.
SIMILARITY_THRESHOLD = 0.9


def find_comoving_pairs(
    quotes: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Return co-moving pairs with their exact similarity.

    LSH misses a pair with probability at most `false_negative_rate`.
    """
    vectors = build_return_vectors(quotes)
    return find_similar_pairs(
        vectors,
        threshold,
        LshConfig.cheapest(vectors.size, threshold, false_negative_rate),
    )


def find_blocs(
    quotes: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    false_negative_rate: float = 1e-15,
) -> DataFrame:
    """Assign each currency to a bloc: its connected component in the graph of co-moving pairs.

    Regardless of the number of currencies, an edge is missed with probability at most `false_negative_rate`, which
    is negligible by default.
    """
    vectors = build_return_vectors(quotes)
    edges = find_similarity_edges(
        vectors,
        threshold,
        LshConfig.cheapest(vectors.size, threshold, false_negative_rate),
    )
    roots = find_component_roots(edges).toDF("char_code", "bloc")
    bloc_sizes = roots.groupBy("bloc").agg((count("*") + 1).alias("bloc_size"))
    members = vectors.rows.join(roots, "char_code", "left").withColumn(
        "bloc", coalesce("bloc", "char_code")
    )
    members_with_size = salted_join(
        members.select("char_code", "bloc"), bloc_sizes, ["bloc"], "char_code"
    )
    return members_with_size.fillna(1, "bloc_size").select(
        "char_code", "bloc", "bloc_size"
    )


def approx_comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-moving currency pairs, such as pegs, in the staging table."""
    return find_comoving_pairs(read_table(spark, data_dir, STAGE_RATES))


def currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the currencies in the staging table into blocs, each identified by its first currency code."""
    return find_blocs(read_table(spark, data_dir, STAGE_RATES))

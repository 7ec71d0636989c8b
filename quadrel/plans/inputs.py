"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from quadrel.operators.keyed import with_traits
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.mentions import posts_with_person, resolve_players
from quadrel.operators.quality_filters import CleanedMatrix, apply_quality_filters
from quadrel.operators.recognisers import Recogniser, build_name_list_recogniser
from quadrel.sources.feed import parse_posts
from quadrel.sources.matrix_store import read_matrix
from quadrel.sources.tables import read_table

TRAITS = ["super_population", "is_female", "purple_hair", "caffeine_consumption"]


def load_matrix_with_traits(spark: SparkSession, data_dir: str) -> GenotypeMatrix:
    """Load the stored matrix and annotate its samples with traits from the `phenotypes` table."""
    return with_traits(
        read_matrix(spark, data_dir), read_table(spark, data_dir, "phenotypes")
    )


def load_cleaned_matrix(spark: SparkSession, data_dir: str) -> CleanedMatrix:
    """`matrix_with_traits` after the sample, call and variant filters."""
    return apply_quality_filters(load_matrix_with_traits(spark, data_dir))


def load_default_recogniser(spark: SparkSession, data_dir: str) -> Recogniser:
    """Build the default recogniser, which matches the names in `person_names`."""
    return build_name_list_recogniser(read_table(spark, data_dir, "person_names"))


def extract_feed_mentions(lines: DataFrame, data_dir: str) -> DataFrame:
    """Extract player mentions from batch or streaming feed lines, using the name list and roster in `data_dir`."""
    spark = lines.sparkSession
    person_posts = posts_with_person(
        parse_posts(lines), load_default_recogniser(spark, data_dir)
    )
    return resolve_players(person_posts, read_table(spark, data_dir, "roster"))

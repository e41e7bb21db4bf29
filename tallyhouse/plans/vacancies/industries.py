"""Employer classification by industry. ``bridge`` maps employers to industries and may contain duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import shuffle_join
from tallyhouse.operators.ordering import sort_rows

# The industry name for software development.
SOFTWARE_INDUSTRY = "Разработка программного обеспечения"


def industry_names(bridge: DataFrame) -> DataFrame:
    """Return one row per ``industry_id``, keeping the name that sorts first in code point order."""
    classified = bridge.filter(F.col("industry_id").isNotNull())
    return classified.groupBy("industry_id").agg(
        F.min("industry_name").alias("industry_name")
    )


def unclassified_employers(employers: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return employers with no bridge row (``reason`` is ``no_row``) or any null industry (``null_industry``)."""
    has_null_industry = F.col("has_blank")
    null_flags = bridge.groupBy("employer_id").agg(
        F.bool_or(F.col("industry_id").isNull()).alias("has_blank")
    )
    employer_names = employers.select(
        F.col("id").alias("employer_id"), F.col("name").alias("employer_name")
    )
    reason = F.when(has_null_industry.isNull(), "no_row").when(
        has_null_industry, "null_industry"
    )
    joined = shuffle_join(employer_names, null_flags, ["employer_id"], "left")
    return joined.select(*employer_names.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def employers_in_industry(
    bridge: DataFrame, industry_name: str = SOFTWARE_INDUSTRY
) -> DataFrame:
    """Return the distinct ``employer_id`` values for the industry, matched by exact name."""
    return (
        bridge.filter(_is_industry(industry_name))
        .select("employer_id")
        .dropna()
        .distinct()
    )


def industry_profiles(bridge: DataFrame) -> DataFrame:
    """Return ``num_industries`` and the ``is_it_company`` flag for each ``employer_id``."""
    return bridge.groupBy("employer_id").agg(
        F.count_distinct("industry_id").alias("num_industries"),
        F.bool_or(_is_industry(SOFTWARE_INDUSTRY)).alias("is_it_company"),
    )


def nth_by_industry_count(
    employers: DataFrame, bridge: DataFrame, count: int = 4, offset: int = 2
) -> DataFrame:
    """Sort the employer names with exactly ``count`` industry entries and return the one at 0-based ``offset``."""
    counts = bridge.groupBy(F.col("employer_id").alias("id")).agg(
        F.count("industry_id").alias("entries")
    )
    counts_by_name = (
        shuffle_join(employers, counts, ["id"])
        .groupBy("name")
        .agg(F.sum("entries").alias("entries"))
    )
    employer_names = counts_by_name.filter(F.col("entries") == count).select(
        F.col("name").alias("employer_name")
    )
    return sort_rows(employer_names, ["employer_name"]).offset(offset).limit(1)


def _is_industry(industry_name: str) -> Column:
    return F.col("industry_id").isNotNull() & (F.col("industry_name") == industry_name)

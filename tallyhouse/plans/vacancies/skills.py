"""Parse and analyse the tab-delimited ``key_skills`` column of vacancies."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rounding import rounded_mean
from tallyhouse.functions.text import KeywordRule, count_items, matches_keywords
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import with_columns_no_pushdown
from tallyhouse.plans.vacancies.titles import (
    DATA_SCIENCE_TITLES,
    filter_title_rule,
    is_non_junior,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import get_parallelism

_TRIMMED_ITEM = r"[^\t ](?:[^\t]*[^\t ])?"


def count_skills() -> Column:
    """Return the skill count as the number of tabs plus one, or 0 if ``key_skills`` is null or only spaces."""
    return F.when(F.trim("key_skills") != "", count_items("key_skills")).otherwise(0)


def distinct_skills() -> Column:
    """Return a vacancy's distinct skills, trimmed of spaces and lowercased. Null input gives an empty array."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.coalesce("key_skills", F.lit(""))), F.lit(_TRIMMED_ITEM), 0
        )
    )


def skill_count_stats(
    vacancies: DataFrame, rule: KeywordRule = DATA_SCIENCE_TITLES
) -> DataFrame:
    """Return the mean skill count of matching vacancies that have skills, rounded to two decimal places.

    Means are computed for ``all`` and ``nojunior`` vacancies, using both the item count (``p1``) and the
    tab delimiter count (``no_p1``).
    """
    n_skills = F.col("items")
    with_skills = (
        filter_title_rule(vacancies, rule)
        .withColumn("items", count_skills())
        .filter(n_skills > 0)
    )
    return with_skills.agg(
        *(
            rounded_mean(F.when(condition, count), 2)
            .cast("double")
            .alias(f"{scope}_{method}")
            for scope, condition in {
                "all": F.lit(True),
                "nojunior": is_non_junior(),
            }.items()
            for method, count in {"p1": n_skills, "no_p1": n_skills - 1}.items()
        )
    )


def skill_demand(
    vacancies: DataFrame, rule: KeywordRule = DATA_SCIENCE_TITLES
) -> DataFrame:
    """Count the vacancies that require each skill, overall and among those matching the title rule.

    ``ds_share`` divides the latter count by the number of matching vacancies, including those without skills.
    """
    # Append a null sentinel skill to every vacancy so that its group gives the totals in the same scan.
    skills_with_sentinel = F.array_append(distinct_skills(), F.lit(None).cast("string"))
    demand = materialize(
        with_columns_no_pushdown(vacancies, {"matches": matches_keywords("name", rule)})
        .select("matches", F.explode(skills_with_sentinel).alias("skill"))
        .groupBy("skill")
        .agg(
            F.count("*").alias("n_vacancies"),
            F.count_if("matches").alias("n_data_science"),
        )
    )
    n_matching = (
        demand.filter(F.col("skill").isNull()).select("n_data_science").scalar()
    )
    return demand.dropna(subset="skill").withColumn(
        "ds_share", F.try_divide("n_data_science", n_matching)
    )


def frequent_skill_sets(vacancies: DataFrame, min_percent: int = 1) -> DataFrame:
    """Mine frequent itemsets of two or more skills.

    An itemset must occur in at least two vacancies and in at least ``min_percent`` percent of those with skills.
    ``support`` is its share of the vacancies with skills, and ``lift`` is the ratio of that to the support expected
    if its skills were independent. FP-growth avoids enumerating the skill subsets of each vacancy.
    """
    baskets = materialize(vacancies.select(distinct_skills().alias("items"))).filter(
        F.size("items") > 0
    )
    total = max(baskets.count(), 1)
    min_count = max(2, -(-total * min_percent // 100))
    # Subtract 0.5 so that rounding cannot raise the minimum count that FPGrowth derives from minSupport.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / total, 1),
        numPartitions=get_parallelism(vacancies.sparkSession),
    )
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.filter(F.col("freq") >= min_count)
    )

    skill_support = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0], F.col("freq") / total
    )
    exploded_itemsets = itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), "\t").alias("bundle"),
        F.size("items").alias("n_skills"),
        F.col("freq").alias("n_vacancies"),
        (F.col("freq") / total).alias("support"),
        F.explode("items").alias("skill"),
    )
    skill_sets = lookup_join(
        exploded_itemsets, skill_support.toDF("skill", "share"), ["skill"]
    )
    skill_sets = skill_sets.groupBy("bundle", "n_skills", "n_vacancies", "support")
    return skill_sets.agg((F.col("support") / F.product("share")).alias("lift"))

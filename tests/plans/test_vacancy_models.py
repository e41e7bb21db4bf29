"""Test skill bundles, recommendations and salary predictions against plain Python references."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.plans.vacancies import queries
from tallyhouse.plans.vacancies.salaries import salary_midpoint
from tallyhouse.sources.tables import load
from tests.support import arrow_table, assert_same_table, make_df


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def skills_of(vacancy):
    return {
        skill.strip(" ").lower() for skill in (vacancy["key_skills"] or "").split("\t")
    } - {""}


def test_skill_bundles_match_brute_force_frequent_itemsets(spark, data_dir):
    baskets = [
        sorted(skills)
        for skills in map(skills_of, read_rows(data_dir, "vacancies"))
        if skills
    ]
    itemsets = (
        itertools.combinations(basket, size + 1)
        for basket in baskets
        for size in range(len(basket))
    )
    counts = Counter(itertools.chain.from_iterable(itemsets))
    total = len(baskets)
    expected = [
        (
            "\t".join(itemset),
            len(itemset),
            n,
            n / total,
            n / total / math.prod(counts[skill,] / total for skill in itemset),
        )
        for itemset, n in counts.items()
        if len(itemset) > 1 and n > 1 and 100 * n >= total
    ]
    actual = queries.vacancy_skill_bundles(spark, data_dir)
    assert_same_table(actual.toArrow(), arrow_table(actual.schema.toDDL(), expected))


def reference_similarities(data_dir):
    industries = defaultdict(set)
    groups = defaultdict(list)
    similarities = defaultdict(dict)
    for link in read_rows(data_dir, "employers_industries"):
        industries[link["employer_id"]].add(link["industry_id"])
    for vacancy in read_rows(data_dir, "vacancies"):
        for industry in industries[vacancy["employer_id"]]:
            if None not in (vacancy["area_id"], vacancy["employer_id"], industry):
                groups[vacancy["area_id"], industry].append(
                    (vacancy["id"], skills_of(vacancy))
                )
    for group in groups.values():
        for (left_id, left_skills), (right_id, right_skills) in itertools.permutations(
            group, 2
        ):
            if left_skills & right_skills:
                similarities[left_id][right_id] = len(left_skills & right_skills) / len(
                    left_skills | right_skills
                )
    return similarities


def make_single_market(vacancies):
    """Build vacancy and employer-industry DataFrames for one area and industry from (id, skills) pairs."""
    rows = [(vacancy_id, 1, 1, "\t".join(skills)) for vacancy_id, skills in vacancies]
    employer_industries = make_df("employer_id long, industry_id long", [(1, 1)])
    return (
        make_df("id long, area_id long, employer_id long, key_skills string", rows),
        employer_industries,
    )


def test_predicts_positive_salary_for_all_vacancies_outside_training_set(
    spark, data_dir
):
    vacancies = (
        load(spark, data_dir, "vacancies")
        .select("id", salary_midpoint().alias("salary"))
        .toPandas()
    )
    non_training = vacancies[~((vacancies.salary > 0) & (vacancies.id % 5 != 0))]
    predictions = queries.vacancy_salary_model(spark, data_dir).toPandas()
    assert sorted(predictions.vacancy_id) == sorted(non_training.id)
    assert np.all(np.isfinite(predictions.estimate) & (predictions.estimate > 0))


def test_salary_model_outperforms_median_baseline_on_held_out_vacancies(
    spark, sample_data
):
    sample_dir = str(sample_data / "sf0.01")
    train_df = load(spark, sample_dir, "vacancies").where(
        (salary_midpoint() > 0) & (F.col("id") % 5 != 0)
    )
    median = train_df.agg(F.median(salary_midpoint())).first()[0]
    held_out = (
        queries.vacancy_salary_model(spark, sample_dir).where("salary > 0").toPandas()
    )
    assert (
        np.abs(held_out.estimate - held_out.salary).mean()
        < 0.65 * np.abs(median - held_out.salary).mean()
    )

"""The four job market tables and their summary report."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.vacancies.industries import (
    SOFTWARE_INDUSTRY,
    employers_in_industry,
    industry_names,
    unclassified_employers,
)
from tallyhouse.plans.vacancies.salaries import salary_overview
from tallyhouse.sources.database import Database, scan_db_table
from tallyhouse.sources.tables import load


class JobMarket(NamedTuple):
    """The job market tables. ``employers_industries`` is a many-to-many bridge table that includes industry names."""

    vacancies: DataFrame
    employers: DataFrame
    areas: DataFrame
    employers_industries: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> JobMarket:
        """Read the tables from Parquet using their declared schemas."""
        return cls(*(load(spark, data_dir, table) for table in cls._fields))

    @classmethod
    def from_database(cls, spark: SparkSession, database: Database) -> JobMarket:
        """Read the tables from a database, joining industry names from ``industries`` if the bridge lacks them."""
        bridge = scan_db_table(
            spark, database, "employers_industries", split_by="employer_id"
        )
        if "industry_name" not in map(str.lower, bridge.columns):
            industries = scan_db_table(spark, database, "industries").select(
                "id", "name"
            )
            bridge = lookup_join(
                bridge,
                industries.toDF("industry_id", "industry_name"),
                ["industry_id"],
                "left",
            )
        entity_tables = [
            scan_db_table(spark, database, table, split_by="id")
            for table in cls._fields[:3]
        ]
        return cls(*entity_tables, bridge)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, plus an ``industries`` table derived from the bridge."""
        return self._asdict() | {
            "industries": industry_names(self.employers_industries).toDF("id", "name")
        }


def market_report(market: JobMarket, industry: str = SOFTWARE_INDUSTRY) -> DataFrame:
    """Return a one-row summary of row counts, salary coverage and averages, and employer classification counts."""
    bridge = market.employers_industries

    def count_rows(df: DataFrame, alias: str) -> Column:
        return df.agg(F.count("*")).scalar().alias(alias)

    return salary_overview(market.vacancies).select(
        "n_vacancies",
        count_rows(market.employers, "n_employers"),
        count_rows(market.areas, "n_areas"),
        count_rows(industry_names(bridge), "n_industries"),
        "with_salary",
        "avg_salary_from",
        "avg_salary_to",
        count_rows(
            unclassified_employers(market.employers, bridge), "without_industry"
        ),
        count_rows(employers_in_industry(bridge, industry), "software_employers"),
    )

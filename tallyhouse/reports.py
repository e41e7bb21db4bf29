"""Registry of the built-in reports from all domains, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.churn import queries as churn
from tallyhouse.plans.currency import queries as currency
from tallyhouse.plans.flows import queries as flows
from tallyhouse.plans.loans import queries as loans
from tallyhouse.plans.uploads import queries as uploads
from tallyhouse.plans.vacancies import queries as vacancies
from tallyhouse.plans.weather import queries as weather
from tallyhouse.streaming import queries as streams

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return the public functions of the ``queries`` modules; each takes a session and a data directory."""
    return {
        name: function
        for module in (
            weather,
            vacancies,
            flows,
            churn,
            uploads,
            loans,
            currency,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_report_summary(report: Report) -> str:
    """Return the first line of a report's docstring."""
    return (report.__doc__ or "").partition("\n")[0]

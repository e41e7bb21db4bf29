"""CLI commands for batch jobs."""

import datetime as dt
from argparse import Namespace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import options
from tallyhouse.cli.command import (
    CommandRegistry,
    assignment,
    name_or_position,
    option,
    path,
)
from tallyhouse.functions.csv_text import SEPARATOR
from tallyhouse.functions.text import Phrase
from tallyhouse.operators.timeseries import PERIODS
from tallyhouse.plans.churn.model import fit_risk_model, score_customers
from tallyhouse.plans.churn.segments import run_churn_report
from tallyhouse.plans.currency.conversion import CURRENCY_NAMES, convert_as_of_sent_time
from tallyhouse.plans.currency.rates import read_rate_files
from tallyhouse.plans.flows.model import fit_attack_model, score_flows
from tallyhouse.plans.flows.traffic import run_attack_report
from tallyhouse.plans.loans.book import run_loan_book
from tallyhouse.plans.sales.dashboard import (
    DEFAULT_ORIGINS,
    dashboard_panels,
    export_daily_sales,
)
from tallyhouse.plans.uploads.chosen_charts import KINDS, Chart
from tallyhouse.plans.uploads.report import (
    run_csv_charts,
    run_csv_import,
    run_csv_profile,
)
from tallyhouse.plans.vacancies import market, titles
from tallyhouse.plans.weather import ingest
from tallyhouse.plans.weather.daily import MEASURES
from tallyhouse.plans.weather.dashboard import DashboardView, run_dashboard
from tallyhouse.plans.weather.database import append_days, load_first_writes, read_days
from tallyhouse.plans.weather.trend import DEFAULT_WINDOW, WINDOWS
from tallyhouse.reports import discover_reports, get_report_summary
from tallyhouse.sources.database import (
    JDBC_PREFIX,
    Database,
    configured_database,
    run_sql,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.flows import read_scores

COMMANDS = CommandRegistry()

# Maps each model name to its input table, fit function and scoring function.
_MODEL_REGISTRY = {
    "attack": ("flows", fit_attack_model, score_flows),
    "churn": ("churn", fit_risk_model, score_customers),
}
_MODEL_OPTIONS = (
    option("kind", "which model", choices=_MODEL_REGISTRY),
    path("--input", "Parquet of flows or of bank customers"),
    path("--model", "folder of the saved model"),
)
_SEPARATOR = option("--sep", "field separator", default=SEPARATOR)
_DATA_DIR = option(
    "--data-dir",
    "folder of the Parquet tables; without it the database is read",
    metavar="PATH",
)


@COMMANDS.add(
    option(
        "name", "one of the reports below", choices=discover_reports(), metavar="NAME"
    ),
    path("--data-dir", "folder that holds each table as <table>.parquet"),
    epilog="reports:\n"
    + "\n".join(
        f"  {name}\n      {get_report_summary(report_fn)}"
        for name, report_fn in discover_reports().items()
    ),
)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named report on a data directory with default settings."""
    return discover_reports()[args.name](spark, args.data_dir)


@COMMANDS.add(options.PAYLOADS, options.TARGET, options.MODE)
def weather_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new days from landed weather responses into the daily table."""
    return ingest.run_ingest(spark, args.payloads, args.target, args.mode)


@COMMANDS.add(options.TARGET)
def weather_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate the daily table by city and date, keeping the first record written."""
    table = ingest.daily_table(spark, args.target)
    ingest.deduplicate(table)
    return table.read()


@COMMANDS.add(options.READINGS, options.TARGET)
def weather_upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert fully observed days into the daily table."""
    readings = read_table(spark, "weather_hourly", args.readings)
    return ingest.upsert_observed(ingest.daily_table(spark, args.target), readings)


@COMMANDS.add(
    path("--input", "the daily weather table"),
    option("--table", "database table", default="weather"),
    option(
        "--append",
        "store every row, even of city-days that the table has",
        action="store_true",
    ),
)
def weather_to_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert rows with new (city, date) keys into a database table, creating it if needed."""
    daily_df = ingest.read_stored_days(spark, args.input)
    if args.append:
        append_days(daily_df, _get_database(spark), args.table)
    else:
        load_first_writes(
            daily_df, _get_database(spark), args.table, ingest.write_order()
        )
    return read_days(spark, _get_database(spark), args.table)


@COMMANDS.add(
    option(
        "--input",
        "the daily weather table; without it the database is read",
        metavar="PATH",
    ),
    option("--table", "database table", default="weather"),
    options.OUTPUT,
    option("--cities", "cities to show; all if left out", nargs="+"),
    option("--start", "first date to show", type=dt.date.fromisoformat),
    option("--end", "last date to show", type=dt.date.fromisoformat),
    option(
        "--measure",
        "measure to smooth",
        choices=MEASURES,
        default=DashboardView.measure,
    ),
    option(
        "--window",
        "3 to 30 rows to smooth over",
        type=int,
        choices=WINDOWS,
        metavar="N",
        default=DEFAULT_WINDOW,
    ),
    option(
        "--period",
        "period to roll up to",
        choices=PERIODS,
        default=DashboardView.period,
    ),
)
def weather_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all weather dashboard panels."""
    if args.input:
        daily_df = ingest.read_stored_days(spark, args.input)
    else:
        daily_df = read_days(spark, _get_database(spark), args.table)
    view = DashboardView(
        args.cities, args.start, args.end, args.measure, args.window, args.period
    )
    return run_dashboard(daily_df, args.output, view)


@COMMANDS.add(_DATA_DIR)
def market_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the job market overview report."""
    return market.market_report(_load_job_market(spark, args))


@COMMANDS.add(
    option("sql", "a query in Spark SQL"),
    _DATA_DIR,
    option(
        "--in-database",
        "let the database run the query, in its own dialect",
        action="store_true",
    ),
    option(
        "--split-by",
        "with --in-database, an integer column of the result to fetch it in parallel by",
    ),
)
def market_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against vacancies, employers, areas, industries and employers_industries."""
    if args.in_database:
        return run_sql(
            spark, args.sql, database=_get_database(spark), split_by=args.split_by
        )
    return run_sql(spark, args.sql, _load_job_market(spark, args).tables())


@COMMANDS.add(
    path("--vacancies", "Parquet of vacancies"),
    option(
        "--titles",
        "title keywords; 'a*b' is a and later b, 'a!b' is a unless b occurs",
        nargs="+",
    ),
    option(
        "--skills",
        "skills to count",
        nargs="+",
        type=assignment,
        metavar="NAME=WORD[,WORD]",
    ),
)
def data_science_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report job market size for data science roles or a custom title rule."""
    rule = titles.DATA_SCIENCE_TITLES
    skills = titles.SKILL_KEYWORDS
    if args.titles:
        terms = (term.split("!") for term in args.titles)
        rule = [
            Phrase(tuple(pattern.split("*")), tuple(exclusions))
            for pattern, *exclusions in terms
        ]
    if args.skills:
        skills = {name: keywords.split(",") for name, keywords in args.skills}
    return titles.data_science_report(
        read_table(spark, "vacancies", args.vacancies), rule, skills
    )


@COMMANDS.add(options.FLOWS, options.OUTPUT)
def attack_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the attack type summary and null counts for network flows."""
    return run_attack_report(spark, args.flows, args.output)


@COMMANDS.add(path("--input", "the output folder of stream-flow-monitor"))
def flow_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the flow monitor's current scores per host."""
    return read_scores(spark, args.input)


@COMMANDS.add(
    path("--csv", "the customer export"),
    option("--multiline", "values may hold line breaks", action="store_true"),
)
def churn_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report churn overall and by segment."""
    return run_churn_report(spark, args.csv, args.multiline)


@COMMANDS.add(
    path("--folder", "folder of CSV files"),
    options.OUTPUT,
    _SEPARATOR,
    option(
        "--details",
        "also write histograms, line charts and parsed dates",
        action="store_true",
    ),
)
def csv_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile CSV files with unknown encodings and schemas."""
    return run_csv_profile(spark, args.folder, args.output, args.sep, args.details)


@COMMANDS.add(
    path("--folder", "a CSV file, or a folder of them"),
    options.OUTPUT,
    _SEPARATOR,
    option("--kind", "kind of chart", choices=KINDS, default="line"),
    *(
        option(
            f"--{axis}",
            "column name, or position from 1",
            required=True,
            type=name_or_position,
        )
        for axis in "xy"
    ),
)
def csv_chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Chart two numeric or date columns from CSV files, or report why they cannot be charted."""
    return run_csv_charts(
        spark, args.folder, args.output, [Chart(args.kind, args.x, args.y)], args.sep
    )


@COMMANDS.add(
    path("--upload", "a CSV file, or a folder of files with like columns"),
    options.OUTPUT,
    _SEPARATOR,
)
def csv_import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a CSV file of unknown encoding to a Parquet table with inferred column types."""
    return run_csv_import(spark, args.upload, args.output, args.sep)


@COMMANDS.add(
    path("--sales", "Parquet of ticket sales"),
    option("--origins", "origins to include", nargs="+", default=list(DEFAULT_ORIGINS)),
    option(
        "--export", "also write the daily trend to this folder as CSV", metavar="PATH"
    ),
)
def sales_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the daily sales trend, sales by travel class and total sales."""
    sales = read_table(spark, "sales", args.sales)
    if args.export:
        export_daily_sales(sales, args.export, args.origins)
    return dashboard_panels(sales, args.origins)


@COMMANDS.add(path("--loans", "Parquet of loans"), options.OUTPUT)
def loan_book(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate loans and write their repayment schedules and totals."""
    return run_loan_book(spark, args.loans, args.output)


@COMMANDS.add(options.MESSAGES, options.RATES, options.CURRENCIES)
def fx_convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert the amount in each chat request using the exchange rate as of its sent time."""
    messages = read_table(spark, "fx_requests", args.messages)
    return convert_as_of_sent_time(
        messages,
        read_rate_files(spark, args.rates),
        dict(args.currencies or CURRENCY_NAMES),
    )


@COMMANDS.add(*_MODEL_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the attack detection or churn risk model, save it to a new directory and score the input data."""
    table, fit_fn, score_fn = _MODEL_REGISTRY[args.kind]
    input_df = read_table(spark, table, args.input)
    model = fit_fn(input_df)
    model.save(args.model)
    return score_fn(input_df, model)


@COMMANDS.add(*_MODEL_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score flows or customers with a saved model."""
    table, _, score_fn = _MODEL_REGISTRY[args.kind]
    return score_fn(
        read_table(spark, table, args.input), PipelineModel.load(args.model)
    )


def _get_database(spark: SparkSession) -> Database:
    database = configured_database(spark)
    if database is None:
        raise SystemExit(
            f"this needs a database: set {JDBC_PREFIX}url in the Spark configuration"
        )
    return database


def _load_job_market(spark: SparkSession, args: Namespace) -> market.JobMarket:
    if args.data_dir:
        return market.JobMarket.from_folder(spark, args.data_dir)
    return market.JobMarket.from_database(spark, _get_database(spark))

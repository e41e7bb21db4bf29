"""Options shared by batch and streaming commands."""

from tallyhouse.cli.command import assignment, option, path
from tallyhouse.plans.weather.daily import PARTS

PAYLOADS = path("--payloads", "Parquet of landed weather responses")
READINGS = path("--readings", "Parquet of hourly weather readings")
TARGET = path("--target", "folder of the daily weather table")
MODE = option("--mode", "which days of each run to load", choices=PARTS, default="all")
FLOWS = path("--flows", "Parquet of network flows")
MESSAGES = path("--messages", "Parquet of chat messages")
RATES = path(
    "--rates", "Parquet of landed files, with the rate responses in its folder 'rates'"
)
CURRENCIES = option(
    "--currencies",
    "all currency names to accept",
    nargs="+",
    type=assignment,
    metavar="NAME=CODE",
)
OUTPUT = path("--output", "folder to write to")

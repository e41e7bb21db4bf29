"""Reader for the customer CSV export."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.selection import project_columns
from tallyhouse.sources.files import scan_csv
from tallyhouse.sources.tables import SCHEMAS

_ROW_NUMBER_COLUMNS = ("row_num", "row_number")


def read_customers_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a customer CSV, cast it to the churn schema and drop the row number column.

    Columns are matched by name (``credit_score`` or ``CreditScore``) in any order; those not in the schema
    remain strings. Empty strings in schema columns become null. A value that cannot be cast fails the job.
    """
    raw_df = scan_csv(spark, path, multiline=multiline, inferSchema=False)
    renamed_df = raw_df.toDF(
        *(re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower() for name in raw_df.columns)
    )
    typed_cols = {
        field.name: F.nullif(field.name, F.lit("")).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS["churn"])
        if field.name in renamed_df.columns
    }
    return project_columns(
        renamed_df.withColumns(typed_cols), drop=_ROW_NUMBER_COLUMNS, if_present=True
    )

"""Write a set of result tables and summarize their contents."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsieve.functions.numbers import total
from rxsieve.schema import TOTAL_TYPE
from rxsieve.session import execute_concurrently
from rxsieve.sources.tables import write_table

log = logging.getLogger(__name__)

Report = Callable[[DataFrame], DataFrame]


def store_results(
    claims: DataFrame, reports: Mapping[str, Report], output: str
) -> dict[str, DataFrame]:
    """Run the ``reports`` concurrently, write each to ``output/NAME``, and return the tables."""

    def store_report(name: str) -> DataFrame:
        table = write_table(reports[name](claims), f"{output}/{name}")
        log.info("Stored %s/%s", output, name)
        return table

    tables = execute_concurrently(
        claims.sparkSession, [partial(store_report, name) for name in reports]
    )
    return dict(zip(reports, tables))


def summarize_results(
    tables: Mapping[str, DataFrame], expected: DataFrame
) -> DataFrame:
    """Return the row count, claim count and total paid in ``tables`` for each ``expected`` row.

    The ``result`` column of ``expected`` names the table. Any other columns are grouping keys.
    """

    def first_existing_column(table: DataFrame, *names: str) -> Column:
        return next(
            (F.col(name) for name in names if name in table.columns), F.lit(None)
        )

    stored_rows = [
        table.withColumn("result", F.lit(name)).select(
            *expected.columns,
            F.lit(True).alias("stored"),
            first_existing_column(table, "claim_count", "total_claims")
            .cast("long")
            .alias("claims"),
            first_existing_column(table, "total_paid", "paid_amount")
            .cast(TOTAL_TYPE)
            .alias("paid"),
        )
        for name, table in tables.items()
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return (
        reduce(union_by_name, stored_rows, expected)
        .groupBy(*expected.columns)
        .agg(
            F.count("stored").alias("result_rows"),
            F.sum("claims").alias("result_claims"),
            total("paid").alias("result_paid"),
        )
    )

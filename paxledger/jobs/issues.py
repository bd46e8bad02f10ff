"""Data quality jobs that log what the loads null, drop or reject, and recover some of those rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxledger.cleaning.bookings import check_with_dictionary_spellings, recovered_rows
from paxledger.jobs.loads import quarantine
from paxledger.sources import warehouse
from paxledger.sources.files import rebalance_for_write
from paxledger.sources.scratch import MaterializedResult, releasing_stored


def counts_table_name(table: str) -> str:
    return f"{table}_counts"


def log_issues(issues: DataFrame, table: str) -> None:
    """Write a feed's field issues to ``table`` and their counts to ``counts_table_name(table)``."""
    warehouse.create_or_replace(table, rebalance_for_write(issues))
    logged_issues = issues.sparkSession.table(table)
    counts = logged_issues.groupBy("field_name", "problem", "effect").agg(
        F.count("*").alias("issues")
    )
    warehouse.create_or_replace(counts_table_name(table), counts)


def recover_bookings(lines: DataFrame, table: str, *passthrough: str) -> None:
    """Recover rows that the regular load drops because they use the data dictionary's spellings.

    Recovered rows overwrite ``table``, and lines that are still rejected overwrite its error table.
    Both outputs keep the ``passthrough`` columns of the source line.
    """
    with releasing_stored():
        validated = MaterializedResult(
            check_with_dictionary_spellings(lines.select(*passthrough, "raw_line"))
        ).rows
        warehouse.create_or_replace(
            table, rebalance_for_write(recovered_rows(validated, *passthrough))
        )
        quarantine(validated, table, *passthrough)

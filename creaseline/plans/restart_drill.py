"""Use fault injection to show that an interrupted rebuild can be rerun on a given file system."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creaseline.plans.rebuild import load_tables
from creaseline.sinks.warehouse import Warehouse
from creaseline.sources.policies import Policies


class _SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a rebuild."""


@dataclass(frozen=True)
class RestartResult:
    """Row counts of the published tables after the failure, before and after the restart."""

    before: dict[str, int]
    after: dict[str, int]


def simulate_restart(
    initial_files: DataFrame,
    all_files: DataFrame,
    policies: Policies,
    warehouse: Warehouse,
    fail_after: str = "matches",
) -> RestartResult:
    """Publish the initial files, interrupt a rebuild from all files, and then rerun it.

    The failure is injected after the table ``fail_after`` is written and before its downstream
    tables are built. No cleanup is done between the attempts.
    """

    def inject_failure(table: str, df: DataFrame) -> None:
        if table == fail_after:
            raise _SimulatedFailure

    load_tables(initial_files, policies, warehouse)
    with suppress(_SimulatedFailure):
        load_tables(all_files, policies, warehouse, on_written=inject_failure)
    reopened = Warehouse(warehouse.spark, warehouse.root)
    counts_before = reopened.row_counts()
    load_tables(all_files, policies, reopened)
    return RestartResult(counts_before, after=reopened.row_counts())

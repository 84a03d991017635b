"""Simulation of a failed load, to verify that a storage system keeps the model consistent."""

import logging

from pyspark.sql import DataFrame

from rosterflow.jobs.model import load_model, row_counts
from rosterflow.plans.model import MODEL_TABLES
from rosterflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SimulatedLoadFailure(RuntimeError):
    """The failure injected during a recovery simulation."""


def simulate_recovery(
    warehouse: Warehouse,
    staging: DataFrame,
    branches: DataFrame,
    fail_after: str = "employee",
) -> DataFrame:
    """Fail a load after it writes the `fail_after` table, restart it, then run it once more.

    Returns the row counts visible to a reader in each table after each of the three attempts.
    """
    if fail_after not in MODEL_TABLES:
        raise ValueError(f"The model has no table {fail_after}")

    def inject_failure(table: str) -> None:
        if table == fail_after:
            raise SimulatedLoadFailure(f"stopped after writing {table}")

    try:
        load_model(warehouse, staging, branches, on_table=inject_failure)
    except SimulatedLoadFailure as error:
        log.warning("The load failed: %s", error)

    snapshots = {"rows_after_stop": warehouse.snapshot()}
    for attempt in ("rows_after_restart", "rows_after_rerun"):
        reopened = Warehouse(warehouse.spark, warehouse.root)
        load_model(reopened, staging, branches)
        snapshots[attempt] = reopened.snapshot()
    return row_counts(**snapshots)

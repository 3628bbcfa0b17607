"""Full pipeline refresh: load the tables, build the models and run the quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from plymill.ingest.batch import Batch
from plymill.ingest.rules import DEFAULT_RULES, LoadRules
from plymill.models.publish import ensure_seed, publish_models, publish_piece_costs
from plymill.plans.load import LoadReport, load_batch
from plymill.quality.offenders import store_failures
from plymill.quality.report import Report, run_checks
from plymill.quality.suite import SUITE, Check
from plymill.sources.warehouse import STAGING, Warehouse


def refresh(
    raw_games: DataFrame,
    piece_costs: DataFrame | None,
    warehouse: Warehouse,
    rules: LoadRules = DEFAULT_RULES,
) -> tuple[LoadReport, Report]:
    """Rebuild the tables, models and quality report from raw games.

    Every step overwrites its own output, so the refresh is idempotent. Failed checks are reported but do
    not remove rows. Without ``piece_costs``, the existing seed is published, falling back to the defaults.
    """
    load_report = load_batch(Batch.of(raw_games, rules), warehouse)
    if piece_costs is None:
        ensure_seed(warehouse)
    else:
        publish_piece_costs(warehouse, piece_costs)
    publish_models(warehouse)
    return load_report, check_published_models(warehouse)


def check_published_models(
    warehouse: Warehouse,
    checks: Sequence[Check] = SUITE,
    *,
    with_offenders: bool = False,
) -> Report:
    """Run the checks against the published models, and write the report and, optionally, the failing records."""
    read_model = partial(warehouse.read, STAGING)
    report = run_checks(warehouse.spark, checks, read_model)
    report.store(warehouse)
    if with_offenders:
        store_failures(
            warehouse,
            [outcome.check for outcome in report.outcomes if outcome.failures],
            read_model,
        )
    return report

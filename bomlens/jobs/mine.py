"""Job that catalogs pairs and mines association rules from a delivery and the history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bomlens.jobs.delivery import prepare_delivery
from bomlens.operators.classify import label_pairs
from bomlens.operators.metrics import count_files_by_side, score_pairs
from bomlens.operators.uses import pair_uses
from bomlens.plans import catalog
from bomlens.plans.mining import MiningRun
from bomlens.settings import MiningSettings
from bomlens.sources.history import ABSORB_ALL, History, require_policy
from bomlens.sources.sinks import ReportFolder
from bomlens.tasks import run_concurrently
from bomlens.workspace import releasing_working_tables

Tables = dict[str, DataFrame]


@releasing_working_tables()
def mine_delivery(
    lines: DataFrame,
    critical: DataFrame,
    reports: ReportFolder,
    history: History,
    settings: MiningSettings = MiningSettings(),
    policy: str = ABSORB_ALL,
    uploads: DataFrame | None = None,
) -> Tables:
    """Write the catalog, new pairs, priorities, ledger, rules and stage counts, then update the history.

    Merging the delivery is the last step and also marks it as consumed, so a run that fails
    earlier changes only its reports. The `where_used` table has one row per pair and file.
    See `prepare_delivery` for `uploads`. Returns the stored tables.
    """
    require_policy(policy)
    delivery = prepare_delivery(lines, history, uploads)
    all_lines = delivery.with_history
    usage = pair_uses(all_lines)
    file_counts = count_files_by_side(usage)
    labelled_pairs = label_pairs(file_counts, critical, settings.threshold)
    results = run_concurrently(
        lines.sparkSession,
        lambda: _write_catalog(
            catalog.pair_catalog(all_lines, usage, labelled_pairs, file_counts), reports
        ),
        lambda: reports.write_all({"where_used": catalog.where_used(usage)}),
        lambda: reports.write_all(
            {"priority_report": catalog.build_priority_report(score_pairs(file_counts))}
        ),
        lambda: reports.write_all(
            {"line_ledger": catalog.build_line_ledger(all_lines)}
        ),
        lambda: _write_rules(
            MiningRun(usage, settings, file_counts), critical, reports
        ),
    )
    delivery.absorb_into(history, policy)
    return {name: table for tables in results for name, table in tables.items()}


def _write_catalog(pairs: DataFrame, reports: ReportFolder) -> Tables:
    catalog_df = reports.write("pair_catalog", pairs)
    return {"pair_catalog": catalog_df} | reports.write_all(
        {"new_pairs_report": catalog.new_pairs_report(catalog_df)}
    )


def _write_rules(run: MiningRun, critical: DataFrame, reports: ReportFolder) -> Tables:
    return reports.write_all(
        {
            "status_rules_report": run.rules_report(),
            "run_summary": run.summary(critical),
        }
    )

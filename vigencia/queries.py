"""Named jobs over a folder of warehouse tables.

Each function takes a SparkSession and the folder holding the twelve tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame with the job's
columns. Parameters default to the report's usual period, July 2017.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from vigencia.operators import allocation
from vigencia.operators.intervals import coalesce_spans
from vigencia.period import DATA_SPAN, JULY_2017, Period
from vigencia.plans import accruals, audits, cover, facts, quality, relations, report, settlements
from vigencia.session import shared_dir
from vigencia.tables import read_table, read_tables


def _t(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root)


# --- The period report and its variants ------------------------------------------

def allocation_report(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return report.allocation_report(_t(spark, root), period)


def report_period_range(spark: SparkSession, root: str, period: Period = Period(dt.date(2017, 1, 1), dt.date(2017, 12, 31))) -> DataFrame:
    """The period report over several months taken as one period."""
    return report.allocation_report(_t(spark, root), period)


def allocation_report_merged(spark: SparkSession, root: str, d: dt.date = JULY_2017.start) -> DataFrame:
    return report.allocation_report_merged(_t(spark, root), d)


def connected_facts(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return report.connected_facts(_t(spark, root), period)


def drill_down_report(spark: SparkSession, root: str, period: Period = JULY_2017,
                      filters=report.DEFAULT_DRILL_FILTERS) -> DataFrame:
    return report.drill_down_report(_t(spark, root), period, filters)


def report_as_of_load(spark: SparkSession, root: str, period: Period = JULY_2017,
                      load_time: dt.datetime = report.DEFAULT_AS_OF) -> DataFrame:
    return report.report_as_of_load(_t(spark, root), period, load_time)


def report_restatement_diff(spark: SparkSession, root: str, period: Period = JULY_2017,
                            load_time: dt.datetime = report.DEFAULT_AS_OF) -> DataFrame:
    return report.report_restatement_diff(_t(spark, root), period, load_time)


def operator_shares(spark: SparkSession, root: str) -> DataFrame:
    return allocation.operator_shares(read_table(spark, root, "venture_members"), read_table(spark, root, "assignments"))


def contract_shares(spark: SparkSession, root: str) -> DataFrame:
    shares = allocation.operator_shares(read_table(spark, root, "venture_members"), read_table(spark, root, "assignments"))
    return allocation.contract_shares(read_table(spark, root, "contracts"), shares)


# --- Monthly report and its rollups ---------------------------------------------------

def monthly_report(spark: SparkSession, root: str, span: Period = DATA_SPAN) -> DataFrame:
    return report.monthly_report(_t(spark, root), span)


def operator_settlements(spark: SparkSession, root: str) -> DataFrame:
    return settlements.operator_settlements(_t(spark, root))


def operator_accruals(spark: SparkSession, root: str) -> DataFrame:
    return accruals.operator_accruals(_t(spark, root))


def operator_entitlement_audit(spark: SparkSession, root: str) -> DataFrame:
    return accruals.operator_entitlement_audit(_t(spark, root))


def sql_job_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return settlements.sql_job_reconciliation(_t(spark, root))


# --- Facts ------------------------------------------------------------------------------

def _pop(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "population")


def current_population(spark: SparkSession, root: str) -> DataFrame:
    return facts.current_population(_pop(spark, root))


def version_flags(spark: SparkSession, root: str) -> DataFrame:
    return facts.version_flags(_pop(spark, root))


def population_dedup(spark: SparkSession, root: str) -> DataFrame:
    return facts.population_dedup(_pop(spark, root))


def population_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its reason, as read back from the validated and quarantine tables.

    The rows per reason are written beside them, in a table whose name ends in ``-reasons``.
    """
    out = f"{shared_dir(spark)}/quarantine-{uuid.uuid4().hex}"
    reasons = facts.write_quarantine(facts.classify_facts(_pop(spark, root), read_table(spark, root, "contract_services")), out)
    reasons.write.parquet(f"{out}-reasons")
    return facts.read_quarantine(spark, out)


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    return facts.restatement_audit(_pop(spark, root))


def late_restatements(spark: SparkSession, root: str, lag_days: int = 90) -> DataFrame:
    return facts.late_restatements(_pop(spark, root), lag_days)


def population_by_month(spark: SparkSession, root: str) -> DataFrame:
    return facts.population_by_month(_pop(spark, root))


def fact_gap_months(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_gap_months(_pop(spark, root), read_table(spark, root, "contract_services"))


def approx_population_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return facts.approx_population_quantiles(_pop(spark, root))


def heavy_contract_services(spark: SparkSession, root: str) -> DataFrame:
    return facts.heavy_contract_services(_pop(spark, root))


def population_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return facts.population_anomalies(_pop(spark, root))


def population_forecast(spark: SparkSession, root: str) -> DataFrame:
    return facts.population_forecast(_pop(spark, root))


# --- Quality and profiles ----------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(_t(spark, root))


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_profile(_t(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows(_t(spark, root))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity(_t(spark, root))


def multiple_active_keys(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return quality.multiple_active_keys(_t(spark, root), period)


def code_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.code_variants(_t(spark, root))


def provider_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    return quality.provider_name_normalize(read_table(spark, root, "providers"))


def provider_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.provider_name_conflicts(read_table(spark, root, "providers"))


def municipality_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.municipality_name_conflicts(read_table(spark, root, "municipalities"))


def validity_profile(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return quality.validity_profile(_t(spark, root), period)


def period_activity_flags(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return quality.period_activity_flags(read_table(spark, root, "contracts"), period)


def provider_exemptions_active(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return quality.provider_exemptions_active(read_table(spark, root, "providers"), period)


def active_contracts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return quality.active_contracts_by_month(_t(spark, root))


# --- Shares and assignments -------------------------------------------------------------

def venture_share_check(spark: SparkSession, root: str) -> DataFrame:
    return audits.venture_share_check(read_table(spark, root, "venture_members"))


def lost_assignments(spark: SparkSession, root: str) -> DataFrame:
    return audits.lost_assignments(read_table(spark, root, "assignments"), read_table(spark, root, "venture_members"))


def expired_assignments_in_use(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return audits.expired_assignments_in_use(_t(spark, root), period)


def assignment_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return audits.assignment_overlaps(read_table(spark, root, "assignments"))


def operator_groups(spark: SparkSession, root: str) -> DataFrame:
    return audits.operator_groups(read_table(spark, root, "venture_members"), read_table(spark, root, "assignments"))


def sibling_contract_multiplicity(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return audits.sibling_contract_multiplicity(_t(spark, root), period)


def operator_contract_weights(spark: SparkSession, root: str) -> DataFrame:
    return audits.operator_contract_weights(
        read_table(spark, root, "venture_members"), read_table(spark, root, "assignments")
    )


# --- Validity relations between tables ---------------------------------------------------

def validity_spans_coalesce(spark: SparkSession, root: str) -> DataFrame:
    return coalesce_spans(read_table(spark, root, "contract_services"), ["uftrg_id"])


def interval_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return relations.interval_anomalies(_t(spark, root))


def municipality_spell_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return relations.municipality_spell_overlaps(read_table(spark, root, "municipalities"))


def uncovered_services(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return relations.uncovered_services(_t(spark, root), period)


def unconnected_facts(spark: SparkSession, root: str, period: Period = JULY_2017) -> DataFrame:
    return relations.unconnected_facts(_t(spark, root), period)


def contract_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return relations.contract_lifecycle(_t(spark, root))


def fact_municipality_typology(spark: SparkSession, root: str) -> DataFrame:
    return relations.fact_municipality_typology(_t(spark, root))


def provider_contract_overlap(spark: SparkSession, root: str) -> DataFrame:
    return relations.provider_contract_overlap(_t(spark, root))


def service_cover_outlook(spark: SparkSession, root: str, day: dt.date = cover.EXTRACT_DAY) -> DataFrame:
    return cover.service_cover_outlook(_t(spark, root), day)


def service_link_history(spark: SparkSession, root: str) -> DataFrame:
    return cover.service_link_history(_t(spark, root))


# --- Maintained tables ---------------------------------------------------------------------

def _fresh_folder(spark: SparkSession, name: str) -> str:
    import uuid

    from vigencia.session import shared_dir

    return f"{shared_dir(spark)}/vigencia-{name}-{uuid.uuid4().hex}"


def shareable_extracts(spark: SparkSession, root: str, out: str | None = None, replacements: str | None = None) -> DataFrame:
    """Write a copy of all tables with ids and names replaced, and compute the period report from it."""
    from vigencia.sources.sharing import write_shareable

    out, replacements = out or _fresh_folder(spark, "shareable"), replacements or _fresh_folder(spark, "replacements")
    return report.allocation_report(write_shareable(spark, _t(spark, root), out, replacements))


# --- Models ----------------------------------------------------------------------------------

def restatement_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from vigencia.plans import models

    return models.restatement_risk_model(_t(spark, root))


def provider_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    from vigencia.plans import models

    return models.provider_name_clusters(read_table(spark, root, "providers"))

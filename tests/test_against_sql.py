"""Tests that every job expressible in plain SQL matches DuckDB on typical, edge-case and empty tables."""

import pytest

from tests.compare import assert_matches_sql
from yieldmill.aggregates import plain_sql as aggregates_sql
from yieldmill.aggregates import sketches, staged
from yieldmill.analytics import benchmarks, holding, peers, ratings, risk
from yieldmill.analytics import plain_sql as analytics_sql
from yieldmill.history import (
    bars,
    closes,
    exports,
    lookups,
    payouts,
    series,
    trading_days,
    versions,
)
from yieldmill.history import plain_sql as history_sql
from yieldmill.ingest import changes, load, slicing
from yieldmill.ingest import plain_sql as ingest_sql
from yieldmill.quality import (
    audit,
    cadence,
    diagnoses,
    frozen,
    gaps,
    jumps,
    providers,
    unreported,
)
from yieldmill.quality import plain_sql as quality_sql
from yieldmill.relations import chains, families
from yieldmill.relations import plain_sql as relations_sql
from yieldmill.returns import (
    attribution,
    backfill,
    extremes,
    horizons,
    period,
    refresh,
    requests,
    restatements,
    trace,
    universe,
)
from yieldmill.returns import plain_sql as returns_sql

REFERENCE_SQL_BY_JOB = {
    period.period_return: returns_sql.PERIOD_RETURN,
    period.period_bounds: returns_sql.PERIOD_BOUNDS,
    universe.fund_universe: returns_sql.FUND_UNIVERSE,
    universe.code_substitution: returns_sql.CODE_SUBSTITUTION,
    horizons.trailing_returns: returns_sql.TRAILING_RETURNS,
    horizons.to_date_returns: returns_sql.TO_DATE_RETURNS,
    trace.period_return_trace: returns_sql.RETURN_TRACE,
    requests.request_returns: returns_sql.REQUEST_RETURNS,
    extremes.request_period_extremes: returns_sql.PERIOD_EXTREMES,
    backfill.period_return_backfill: returns_sql.ROLLING_RETURNS,
    refresh.period_return_refresh: returns_sql.REFRESHED_RETURNS,
    attribution.return_attribution: returns_sql.RETURN_ATTRIBUTION,
    restatements.return_restatements: returns_sql.RESTATED_RETURNS,
    slicing.balanced_scan_ranges: ingest_sql.BALANCED_SPLIT_POINTS,
    load.net_value_load: ingest_sql.CLASSIFIED_VALUES,
    changes.net_value_merge: ingest_sql.MERGED_VALUES,
    changes.null_safe_change_match: ingest_sql.CHANGE_MATCHES,
    staged.global_mean: aggregates_sql.GLOBAL_MEAN,
    staged.slice_max_sum: aggregates_sql.SUM_OF_SLICE_MAXIMA,
    staged.sliced_user_aggregate: aggregates_sql.MEAN_MONTHLY_HIGH,
    sketches.frequent_request_codes: aggregates_sql.FREQUENT_REQUEST_CODES,
    lookups.latest_net_value: history_sql.LATEST_NET_VALUE,
    lookups.value_as_of: history_sql.VALUE_AS_OF,
    lookups.value_as_known: history_sql.VALUE_AS_KNOWN,
    series.adjusted_values: history_sql.ADJUSTED_VALUES,
    closes.daily_returns: history_sql.DAILY_RETURNS,
    closes.calendar_returns: history_sql.CALENDAR_RETURNS,
    trading_days.daily_filled_values: history_sql.DAILY_FILLED_VALUES,
    versions.value_versions: history_sql.VALUE_VERSIONS,
    payouts.payout_events: history_sql.PAYOUT_EVENTS,
    bars.keyed_reduce_bars: history_sql.WEEKLY_BARS,
    exports.text_export: history_sql.ARCHIVE_LINES,
    exports.value_history_hash_export: history_sql.HISTORY_HASHES,
    unreported.unreported_funds: quality_sql.UNREPORTED_FUNDS,
    audit.source_audit: quality_sql.SOURCE_AUDIT,
    gaps.valuation_gaps: quality_sql.VALUATION_GAPS,
    jumps.unexplained_jumps: quality_sql.UNEXPLAINED_JUMPS,
    diagnoses.jump_diagnoses: quality_sql.JUMP_DIAGNOSES,
    cadence.reporting_cadence: quality_sql.REPORTING_CADENCE,
    frozen.frozen_values: quality_sql.FROZEN_VALUES,
    providers.provider_scorecard: quality_sql.PROVIDER_SCORECARD,
    peers.peer_ranks: analytics_sql.PEER_RANKS,
    peers.return_summary: analytics_sql.RETURN_SUMMARY,
    peers.monthly_leaders: analytics_sql.MONTHLY_LEADERS,
    peers.quartile_transitions: analytics_sql.QUARTILE_TRANSITIONS,
    benchmarks.type_index: analytics_sql.TYPE_INDEX,
    benchmarks.peer_beta: analytics_sql.PEER_BETA,
    risk.max_drawdown: analytics_sql.MAX_DRAWDOWN,
    risk.rolling_volatility: analytics_sql.ROLLING_VOLATILITY,
    ratings.risk_adjusted_ratings: analytics_sql.RISK_ADJUSTED_RATINGS,
    holding.holding_period_outcomes: analytics_sql.HOLDING_OUTCOMES,
    chains.substitution_chains: relations_sql.SUBSTITUTION_CHAINS,
    families.code_families: relations_sql.CODE_FAMILIES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_typical_tables(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), small_dir, REFERENCE_SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_sql_on_edge_case_and_skewed_tables(spark, odd_dir, as_if_large, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, REFERENCE_SQL_BY_JOB[job])

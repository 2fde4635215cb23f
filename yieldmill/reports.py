"""Registry of report jobs that require only a data directory, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yieldmill.aggregates import sketches, staged
from yieldmill.analytics import (
    benchmarks,
    holding,
    peers,
    ratings,
    risk,
    savings,
    style,
)
from yieldmill.history import (
    bars,
    closes,
    lookups,
    payouts,
    series,
    trading_days,
    versions,
)
from yieldmill.ingest import changes, slicing
from yieldmill.models import anomalies, classifier, clusters, estimate, similar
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
from yieldmill.relations import chains, families, splice
from yieldmill.returns import (
    attribution,
    backfill,
    extremes,
    horizons,
    period,
    requests,
    restatements,
    trace,
    universe,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        universe.fund_universe,
        universe.code_substitution,
        period.period_bounds,
        horizons.trailing_returns,
        horizons.to_date_returns,
        trace.period_return_trace,
        requests.request_returns,
        extremes.request_period_extremes,
        backfill.period_return_backfill,
        attribution.return_attribution,
        restatements.return_restatements,
        series.adjusted_values,
        lookups.latest_net_value,
        lookups.value_as_of,
        lookups.value_as_known,
        closes.daily_returns,
        closes.calendar_returns,
        trading_days.daily_filled_values,
        versions.value_versions,
        payouts.payout_events,
        bars.keyed_reduce_bars,
        changes.null_safe_change_match,
        slicing.balanced_scan_ranges,
        audit.source_audit,
        unreported.unreported_funds,
        gaps.valuation_gaps,
        jumps.unexplained_jumps,
        diagnoses.jump_diagnoses,
        cadence.reporting_cadence,
        frozen.frozen_values,
        providers.provider_scorecard,
        peers.peer_ranks,
        peers.return_summary,
        peers.monthly_leaders,
        peers.quartile_transitions,
        benchmarks.type_index,
        benchmarks.peer_beta,
        risk.max_drawdown,
        risk.rolling_volatility,
        ratings.risk_adjusted_ratings,
        holding.holding_period_outcomes,
        savings.savings_plan_yield,
        style.style_weights,
        chains.substitution_chains,
        families.code_families,
        splice.spliced_history,
        similar.similar_codes,
        similar.manager_overlaps,
        classifier.fund_type_classifier,
        clusters.risk_clusters,
        estimate.peer_return_estimate,
        anomalies.value_anomaly_scores,
        staged.sliced_user_aggregate,
        sketches.approx_return_quantiles,
        sketches.approx_reporting_codes,
        sketches.frequent_request_codes,
    )
}

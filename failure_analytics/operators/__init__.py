"""DataFrame -> DataFrame operators of the failure analysis.

Every operator is lazy: it builds a plan and triggers no Spark job (the
model fit and a pivot without given values are the only exceptions).
"""

from failure_analytics.operators.anomalies import (
    anomalous_batches,
    batch_test_zscores,
    batch_zscores,
    category_daily_counts,
    daily_failure_counts,
    device_rates,
    device_zscores,
    group_rates,
    outlier_devices,
    spike_bands,
    spike_days,
    test_zscores,
    top_outlier_devices,
    zscore,
)
from failure_analytics.operators.classify import (
    category_share,
    category_summary,
    classify_failures,
    error_summary,
    extract_failures,
    top_error_codes,
)
from failure_analytics.operators.cleaning import (
    REJECT_REASONS,
    clean_from_tagged,
    clean_logs,
    cleaning_report,
    coerce_numeric,
    drop_missing,
    fill_error_code,
    filter_ranges,
    normalize_result,
    parse_timestamps,
    preview_logs,
    reject_summary,
    quarantine_rejects,
    rejects_from_tagged,
    report_aggregates,
    sort_by_time,
    tag_rejects,
)
from failure_analytics.operators.correlation import FEATURES, correlation_significance, feature_correlations
from failure_analytics.operators.dashboard import (
    approx_rate_distribution,
    device_test_rates,
    failure_heatmap,
    failure_heatmap_wide,
    rate_distribution,
    rate_vs_group_mean,
    temperature_rate_vs_mean,
)
from failure_analytics.operators.model import condition_failure_model
from failure_analytics.operators.rates import (
    FREQUENCY_EDGES,
    binned_rates,
    failure_rate_by,
    keyed_rates,
    rate_by_batch,
    rate_by_duration,
    rate_by_frequency,
    rate_by_temperature,
    rate_by_test,
    rate_by_voltage,
)
from failure_analytics.operators.report import (
    approx_executive_summary,
    elevated_temperature_ranges,
    executive_summary,
    flagged_batches,
    key_findings,
    overall_rate,
    temperature_correlation,
    worst_test,
)
from failure_analytics.operators.trends import (
    batch_comparison,
    daily_rate,
    daily_trend,
    rolling_rate,
    weekly_rate,
    weekly_rate_by_test,
)

__all__ = [name for name in dir() if not name.startswith("_")]

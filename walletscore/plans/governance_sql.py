"""DuckDB SQL for model evaluation and monitoring."""

from walletscore.plans.book_sql import (
    CHAMPION,
    DECILE_EDGES,
    DECILE_INDEX,
    ALL_VERSIONS,
    FINITE_PREDICTORS,
    HOLDOUT,
    LATEST_VERSION,
    VALID_APPLICANTS,
    build_scoring_ctes,
    round_for_serving,
)
from walletscore.plans.features_sql import APPLICANT_FEATURES_AS_OF

_IS_COMPLETE = f"""coalesce({FINITE_PREDICTORS} AND isfinite(threshold) AND isfinite(probability)
    AND is_high_risk IS NOT NULL, false)"""

# Compute AUC with the Mann-Whitney rank-sum formula, assigning tied rows their mean rank.
RUN_METRICS_RECORD = f"""
WITH RECURSIVE {build_scoring_ctes(HOLDOUT, ALL_VERSIONS)},
ranked AS (
    SELECT model_version, is_high_risk, round(probability, 9) AS score,
        rank() OVER (PARTITION BY model_version ORDER BY score)
            + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT model_version, n_estimators, max_depth, min_samples_leaf, count(is_high_risk) AS n_rows,
    count(*) FILTER (is_high_risk = 1) AS positives,
    (sum(mean_rank * is_high_risk) - positives * (positives + 1) / 2)
        / nullif(positives * (n_rows - positives), 0) AS roc_auc
FROM model_versions LEFT JOIN ranked USING (model_version)
GROUP BY model_version, n_estimators, max_depth, min_samples_leaf"""

CHAMPION_CHALLENGER = f"""
WITH metrics AS MATERIALIZED ({RUN_METRICS_RECORD}),
contest AS (
    SELECT {CHAMPION} AS champion_version, {LATEST_VERSION} AS challenger_version,
        (SELECT max(n_rows) FROM metrics) AS n_rows,
        (SELECT roc_auc FROM metrics WHERE model_version = {CHAMPION}) AS champion_auc,
        (SELECT roc_auc FROM metrics WHERE model_version = {LATEST_VERSION}) AS challenger_auc
)
SELECT *, coalesce(challenger_auc > champion_auc, false) AS promote,
    if(promote, challenger_version, champion_version) AS serving_version
FROM contest"""

ROC_CURVE = f"""
WITH RECURSIVE {build_scoring_ctes(HOLDOUT)},
rounded AS (SELECT ({round_for_serving("probability")})::DECIMAL(5,4) AS score, is_high_risk FROM scored)
SELECT DISTINCT score,
    (sum(is_high_risk) OVER (ORDER BY score DESC))::BIGINT AS true_positives,
    (sum(1 - is_high_risk) OVER (ORDER BY score DESC))::BIGINT AS false_positives,
    true_positives / nullif(sum(is_high_risk) OVER (), 0) AS tpr,
    false_positives / nullif(sum(1 - is_high_risk) OVER (), 0) AS fpr
FROM rounded"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {build_scoring_ctes(HOLDOUT)}
SELECT (step / 20)::DECIMAL(3,2) AS threshold,
    count(*) FILTER (probability >= step / 20 AND is_high_risk = 1) AS denied_high,
    count(*) FILTER (probability >= step / 20 AND is_high_risk = 0) AS denied_low,
    count(*) FILTER (probability < step / 20 AND is_high_risk = 1) AS granted_high,
    count(*) FILTER (probability < step / 20 AND is_high_risk = 0) AS granted_low,
    (granted_high + granted_low) / nullif(count(probability), 0) AS approval_rate,
    denied_high / nullif(denied_high + denied_low, 0) AS denial_precision,
    denied_high / nullif(denied_high + granted_high, 0) AS denial_recall
FROM range(21) steps(step) LEFT JOIN scored ON true GROUP BY step"""

PROBABILITY_CALIBRATION = f"""
WITH RECURSIVE {build_scoring_ctes(HOLDOUT)}
SELECT least(floor(round(10 * probability, 9)) + 1, 10)::INT AS band, count(*) AS accounts,
    avg(probability) AS mean_probability, avg(is_high_risk) AS high_risk_rate,
    avg((probability - is_high_risk) ** 2) AS brier_score
FROM scored GROUP BY band"""

CHALLENGER_SWAP_SET = f"""
WITH RECURSIVE {build_scoring_ctes(VALID_APPLICANTS, f"unnest([{CHAMPION}, {LATEST_VERSION}])")}
SELECT applicant_id, threshold AS threshold_used,
    max(probability) FILTER (model_version = {CHAMPION}) AS champion_probability,
    max(probability) FILTER (model_version = {LATEST_VERSION}) AS challenger_probability,
    if(challenger_probability >= threshold, 'newly_denied', 'newly_granted') AS swap
FROM scored GROUP BY applicant_id, threshold HAVING count(DISTINCT probability >= threshold) = 2"""

_AUDIT_ROWS = f"""
    SELECT * RENAME (probability AS logged_probability, is_high_risk AS logged_flag),
        {_IS_COMPLETE} AS is_complete
    FROM audit_log"""
_CHAMPION_AT_LOG_TIME = """(
    SELECT arg_max(model_version, seq) FROM model_aliases
    WHERE alias_name = 'champion' AND set_at <= logged_at)"""

AUDIT_REPLAY = f"""
WITH RECURSIVE {build_scoring_ctes(_AUDIT_ROWS, _CHAMPION_AT_LOG_TIME)}
SELECT logged_at, logged_probability, logged_flag, model_version,
    CASE WHEN NOT is_complete THEN 'incomplete'
        WHEN model_version IS NULL THEN 'no_champion'
        WHEN round(abs(round(probability, 9) - logged_probability), 12) > 0.0001 THEN 'probability'
        WHEN logged_flag != (round(probability, 9) >= threshold)::INT THEN 'decision'
    END AS finding,
    if(is_complete, probability, NULL) AS replayed_probability
FROM scored WHERE finding IS NOT NULL"""

AUDIT_DAILY_REPORT = f"""
SELECT timezone('UTC', logged_at)::DATE AS log_date, count(*) FILTER (is_complete) AS decisions,
    count(*) - decisions AS incomplete, count(*) FILTER (is_complete AND logged_flag = 1) AS denied,
    count(*) FILTER (is_complete AND threshold != 0.5) AS overrides,
    denied / nullif(decisions, 0) AS denial_rate,
    avg(logged_probability) FILTER (is_complete) AS mean_probability
FROM ({_AUDIT_ROWS}) GROUP BY log_date"""


def _build_smoothed_share_expr(bins_column: str) -> str:
    return f"((len([one FOR one IN {bins_column} IF one = bin]) + 0.5::DOUBLE) / (len({bins_column}) + 5))"


FEATURE_DRIFT = f"""
WITH {DECILE_EDGES},
applied AS (
    UNPIVOT ({VALID_APPLICANTS})
    ON amount_mean, avg_momentum, max_velocity INTO NAME feature VALUE x
),
expected AS (
    SELECT feature, list({DECILE_INDEX}) AS training_bins
    FROM holdout_values JOIN deciles USING (feature) GROUP BY feature
),
actual AS (
    SELECT feature, date_trunc('month', timezone('UTC', applied_at))::DATE AS month_start,
        list({DECILE_INDEX}) AS month_bins
    FROM applied JOIN deciles USING (feature) WHERE applied_at IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT feature, month_start, len(month_bins) AS n_applicants,
        {_build_smoothed_share_expr("month_bins")} AS a, {_build_smoothed_share_expr("training_bins")} AS t
    FROM (SELECT *, unnest(range(10)) AS bin FROM actual JOIN expected USING (feature))
)
SELECT feature, month_start, n_applicants, sum((a - t) * ln(a / t)) AS psi
FROM shares GROUP BY ALL"""

_FORM_AND_LOG_ROWS = f"""
    SELECT applicant_id, threshold, 'form' AS source, amount_mean, avg_momentum, max_velocity
    FROM ({VALID_APPLICANTS})
    UNION ALL
    SELECT applicant_id, NULL, 'log', round(amount_mean, 6), round(avg_momentum, 6), max_velocity
    FROM ({APPLICANT_FEATURES_AS_OF})"""

FORM_VS_LOG_DECISIONS = f"""
WITH RECURSIVE {build_scoring_ctes(_FORM_AND_LOG_ROWS)}
SELECT applicant_id, max(threshold) AS threshold_used,
    max(probability) FILTER (source = 'form') AS form_probability,
    max(probability) FILTER (source = 'log') AS log_probability,
    if(log_probability >= threshold_used, 'form_understates', 'form_overstates') AS finding
FROM scored GROUP BY applicant_id
HAVING (form_probability >= threshold_used) != (log_probability >= threshold_used)"""

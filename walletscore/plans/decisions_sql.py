"""DuckDB SQL for lending decisions and model explanations."""

from walletscore.plans.book_sql import (
    ACCOUNTS_WITH_FEATURES,
    AS_OF,
    DECILE_EDGES,
    DECILE_INDEX,
    HOLDOUT,
    LATEST_VERSION,
    VALID_APPLICANTS,
    build_explanation_ctes,
    build_scoring_ctes,
    round_for_serving,
)

# Account features, rounded and cast for model input. Requires a preceding ``accounts`` CTE.
ROUNDED_PREDICTORS = """
    SELECT account_id, round(amount_mean, 6) AS amount_mean, round(avg_momentum, 6) AS avg_momentum,
        max_velocity::DOUBLE AS max_velocity
    FROM accounts"""

LOG_TO_DECISIONS = f"""
WITH RECURSIVE {ACCOUNTS_WITH_FEATURES}, {build_explanation_ctes(ROUNDED_PREDICTORS)}
SELECT account_id, accounts.amount_mean, accounts.avg_momentum, accounts.max_velocity,
    model_version, {round_for_serving("explained.probability")} AS probability,
    CASE WHEN explained.probability >= 0.5 THEN 'denied'
        WHEN explained.probability < 0.5 THEN 'granted' ELSE 'unscored' END AS outcome,
    {round_for_serving("contrib_amount_mean")} AS contrib_amount_mean,
    {round_for_serving("contrib_avg_momentum")} AS contrib_avg_momentum,
    {round_for_serving("contrib_max_velocity")} AS contrib_max_velocity
FROM accounts JOIN explained USING (account_id)"""

APPLICANT_DECISIONS = f"""
WITH RECURSIVE {build_scoring_ctes(VALID_APPLICANTS)}
SELECT applicant_id, probability, scored.threshold AS threshold_used,
    (probability >= scored.threshold)::INT AS is_high_risk,
    CASE is_high_risk WHEN 1 THEN 'denied' WHEN 0 THEN 'granted' ELSE 'invalid' END AS outcome
FROM applicants LEFT JOIN scored USING (applicant_id)"""

AUDIT_LOG_APPEND = f"""
WITH RECURSIVE {build_scoring_ctes(VALID_APPLICANTS)}
SELECT * FROM audit_log
UNION ALL
SELECT {AS_OF}, amount_mean, max_velocity, avg_momentum, threshold,
    (probability >= threshold)::INT, {round_for_serving("probability")}
FROM scored"""

PROMOTE_NEWEST_AND_SCORE = f"""
WITH RECURSIVE {build_scoring_ctes(VALID_APPLICANTS, LATEST_VERSION)}
SELECT applicant_id, (SELECT max(seq) + 1 FROM model_aliases) AS alias_seq, model_version,
    {round_for_serving("scored.probability")} AS probability,
    (scored.probability >= threshold)::INT AS is_high_risk
FROM scored"""

SHAPLEY_CONTRIBUTIONS = f"""
WITH RECURSIVE {build_explanation_ctes(VALID_APPLICANTS)}
SELECT applicant_id, base_value, contrib_amount_mean, contrib_avg_momentum, contrib_max_velocity,
    probability
FROM explained"""

RANKED_CONTRIBUTIONS = f"""
WITH RECURSIVE {build_explanation_ctes(VALID_APPLICANTS)}
SELECT applicant_id, feature, {round_for_serving("contribution")} AS influence,
    (row_number() OVER (PARTITION BY applicant_id ORDER BY influence, feature))::INT
        AS influence_rank,
    if(influence > 0, 'rejection', 'approval') AS direction
FROM factors"""

REASON_CODES = f"""
WITH RECURSIVE {build_explanation_ctes(VALID_APPLICANTS)},
reasons AS (
    SELECT applicant_id,
        list({{'feature': feature, 'influence': influence}} ORDER BY influence DESC, feature)
            FILTER (influence > 0) AS reason
    FROM (SELECT *, {round_for_serving("contribution")} AS influence FROM factors)
    WHERE probability >= threshold GROUP BY applicant_id
)
SELECT applicant_id, reason[1].feature AS reason_1, reason[1].influence AS influence_1,
    reason[2].feature AS reason_2, reason[2].influence AS influence_2,
    coalesce(
        'Denied because ' || array_to_string([
            printf('%s raised the risk by %.2f points', one.feature, 100 * one.influence)
            FOR one IN reason[:2]
        ], ' and ') || '.',
        'Denied at the chosen threshold; no factor raised the risk.'
    ) AS reason_text
FROM reasons"""

SHAPLEY_SUMMARY = f"""
WITH RECURSIVE {build_explanation_ctes(HOLDOUT)}
SELECT feature, count(x) AS n_rows, avg(abs(contribution)) AS mean_abs,
    min(contribution) AS min_value, quantile_cont(contribution, 0.25) AS q1,
    quantile_cont(contribution, 0.5) AS median, quantile_cont(contribution, 0.75) AS q3,
    max(contribution) AS max_value,
    (row_number() OVER (ORDER BY mean_abs DESC, feature))::INT AS importance_rank
FROM unnest(['amount_mean', 'avg_momentum', 'max_velocity']) names(feature)
    LEFT JOIN factors USING (feature)
GROUP BY feature"""

SHAPLEY_BY_FEATURE_DECILE = f"""
WITH RECURSIVE {build_explanation_ctes(HOLDOUT)}, {DECILE_EDGES}
SELECT feature, (1 + {DECILE_INDEX})::INT AS decile, count(*) AS n_rows, min(x) AS min_value,
    max(x) AS max_value, avg(contribution) AS mean_contribution
FROM factors JOIN deciles USING (feature) GROUP BY ALL"""

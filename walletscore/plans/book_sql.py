"""Shared SQL fragments for the DuckDB reference queries of the analyses.

The common table expressions (CTEs) implement the definitions directly, using joins where the
library uses running totals or grids, so the two implementations are unlikely to share a bug.
"""

AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
DAY = "86400000000"
FINITE_PREDICTORS = (
    "isfinite(amount_mean) AND isfinite(avg_momentum) AND isfinite(max_velocity)"
)

DEDUPLICATED_ROWS = """
used AS MATERIALIZED (
    SELECT transaction_id, account_id, ts, amount, loaded_at, epoch_us(ts) AS micros,
        row_number() OVER (
            PARTITION BY account_id ORDER BY ts, transaction_id NULLS LAST, amount NULLS LAST
        ) AS place
    FROM txn_log WHERE account_id IS NOT NULL AND ts IS NOT NULL
)"""


def build_window_query(days: int) -> str:
    """Build a query that adds trailing-window momentum and velocity to each row of ``used``."""
    return f"""
    SELECT own.*, sum(other.amount) AS momentum, count(other.amount) AS velocity
    FROM used own JOIN used other
        ON other.account_id = own.account_id AND other.place <= own.place
        AND other.micros > own.micros - {days} * {DAY}
    GROUP BY ALL"""


def recency_days(as_of: str) -> str:
    """Build an aggregate for the whole days from a group's latest timestamp to ``as_of``."""
    return f"floor((epoch_us({as_of}) - epoch_us(max(ts))) / {DAY})::BIGINT AS recency_days"


def round_for_serving(expr: str) -> str:
    """Build SQL that rounds a probability or contribution to 4 decimal places, half to even."""
    return f"round_even({expr} * 10000, 0) / 10000"


WINDOWED_ROWS = (
    f"{DEDUPLICATED_ROWS}, windowed AS MATERIALIZED ({build_window_query(30)})"
)

COUNT_AND_SUM = """
    count(transaction_id) AS txn_count, coalesce(sum(amount), 0)::DOUBLE AS amount_sum"""

PREDICTOR_AGGREGATES = """
    sum(amount)::DOUBLE / nullif(count(amount), 0) AS amount_mean,
    sum(momentum)::DOUBLE / nullif(count(momentum), 0) AS avg_momentum,
    max(velocity) AS max_velocity"""

ACCOUNTS_WITH_FEATURES = f"""{WINDOWED_ROWS},
accounts AS (
    SELECT account_id, {COUNT_AND_SUM}, {PREDICTOR_AGGREGATES}, {recency_days(AS_OF)}
    FROM windowed GROUP BY account_id
)"""

ACCOUNTS_WITH_RFM = f"""{DEDUPLICATED_ROWS},
accounts AS (
    SELECT account_id, {recency_days(AS_OF)}, {COUNT_AND_SUM} FROM used GROUP BY account_id
)"""

MONTH_STARTS = """
cutoffs AS (SELECT (DATE '2024-08-01' + to_months(n::INT))::DATE AS cutoff FROM range(12) t(n))"""

# Requires an ``accounts`` CTE. Labels each account with every labeler, then filters to the latest.
LABELLED_ACCOUNTS = """
distances AS (
    SELECT accounts.*, labeler_id, high_risk_cluster,
        [((recency_days - means[1]) / scales[1] - centroid[1]) ** 2
            + ((txn_count - means[2]) / scales[2] - centroid[2]) ** 2
            + ((amount_sum - means[3]) / scales[3] - centroid[3]) ** 2
            FOR centroid IN centroids] AS distance
    FROM accounts, labelers
),
clustered AS (
    SELECT * EXCLUDE (distance), list_position(distance, list_min(distance)) - 1 AS cluster,
        (cluster = high_risk_cluster)::INT AS is_high_risk
    FROM distances
),
labelled AS (SELECT * FROM clustered WHERE labeler_id = (SELECT max(labeler_id) FROM labelers))"""

VALID_APPLICANTS = f"""
    SELECT * REPLACE (coalesce(threshold, 0.5) AS threshold) FROM applicants
    WHERE {FINITE_PREDICTORS} AND coalesce(threshold, 0.5) BETWEEN 0 AND 1"""

HOLDOUT = f"SELECT * FROM training_rows WHERE {FINITE_PREDICTORS}"

CHAMPION = "(SELECT arg_max(model_version, seq) FROM model_aliases WHERE alias_name = 'champion')"
LATEST_VERSION = "(SELECT max(model_version) FROM model_versions)"
ALL_VERSIONS = "unnest((SELECT list(model_version) FROM model_versions))"


def _build_tree_traversal_ctes(input_query: str, version: str, coalitions: str) -> str:
    """Build CTEs that traverse every tree of a model version, once per row and feature coalition.

    A coalition is a bit mask: 1 for amount_mean, 2 for avg_momentum and 4 for max_velocity.
    """
    return f"""
inputs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS input_no
    FROM (SELECT *, {version} AS model_version FROM ({input_query}))
),
tree_nodes AS MATERIALIZED (
    SELECT model_version, tree_id, node_no, unnest(node),
        CASE node.feature WHEN 'amount_mean' THEN 1 WHEN 'avg_momentum' THEN 2 ELSE 4 END AS bit,
        node.weight_0 + node.weight_1 AS weight
    FROM (
        SELECT model_version, tree_id, unnest(nodes) AS node,
            generate_subscripts(nodes, 1) - 1 AS node_no
        FROM forest_trees
    )
),
walk AS (
    SELECT input_no, amount_mean, avg_momentum, max_velocity, unnest({coalitions}) AS known,
        tree_id, 0::BIGINT AS node_no, 1::DOUBLE AS share
    FROM inputs JOIN forest_trees USING (model_version) WHERE {FINITE_PREDICTORS}
    UNION ALL
    SELECT input_no, amount_mean, avg_momentum, max_velocity, known, child.tree_id, child.node_no,
        if(known & parent.bit > 0, share, share * child.weight / parent.weight)
    FROM walk JOIN tree_nodes parent USING (tree_id, node_no)
        JOIN (
            SELECT tree_id, node_no AS parent_no, unnest([left_child, right_child]) AS child_no,
                unnest([true, false]) AS is_left
            FROM tree_nodes
        ) branch ON branch.tree_id = parent.tree_id AND branch.parent_no = parent.node_no
        JOIN tree_nodes child ON child.tree_id = branch.tree_id AND child.node_no = branch.child_no
    WHERE known & parent.bit = 0 OR branch.is_left = (
        CASE parent.bit WHEN 1 THEN amount_mean WHEN 2 THEN avg_momentum ELSE max_velocity END
        <= parent.split_value
    )
),
worth AS (
    SELECT input_no, known, sum(share * weight_1 / weight) / count(DISTINCT tree_id) AS value
    FROM walk JOIN tree_nodes USING (tree_id, node_no) WHERE feature IS NULL GROUP BY ALL
)"""


def build_scoring_ctes(input_query: str, version: str = CHAMPION) -> str:
    """Build CTEs ending in ``scored``: input rows with ``model_version`` and ``probability``."""
    return f"""{_build_tree_traversal_ctes(input_query, version, "[7]")},
scored AS (SELECT inputs.*, value AS probability FROM inputs LEFT JOIN worth USING (input_no))"""


def _build_shapley_expr(feature_bit: int, other_bits: tuple[int, int]) -> str:
    weights = {0: 2, other_bits[0]: 1, other_bits[1]: 1, sum(other_bits): 2}
    terms = (
        f"{w} * (v[{mask + feature_bit + 1}] - v[{mask + 1}])"
        for mask, w in weights.items()
    )
    return f"({' + '.join(terms)}) / 6"


def build_explanation_ctes(input_query: str, version: str = CHAMPION) -> str:
    """Build CTEs with Shapley values in wide (``explained``) and long (``factors``) format."""
    return f"""{_build_tree_traversal_ctes(input_query, version, "range(8)")},
explained AS MATERIALIZED (
    SELECT inputs.*, v[1] AS base_value, v[8] AS probability,
        {_build_shapley_expr(1, (2, 4))} AS contrib_amount_mean,
        {_build_shapley_expr(2, (1, 4))} AS contrib_avg_momentum,
        {_build_shapley_expr(4, (1, 2))} AS contrib_max_velocity
    FROM inputs LEFT JOIN (
        SELECT input_no, list(value ORDER BY known) AS v FROM worth GROUP BY input_no
    ) USING (input_no)
),
factors AS (
    SELECT *, unnest(['amount_mean', 'avg_momentum', 'max_velocity']) AS feature,
        unnest([amount_mean, avg_momentum, max_velocity]) AS x,
        unnest([contrib_amount_mean, contrib_avg_momentum, contrib_max_velocity]) AS contribution
    FROM explained
)"""


# The nine inner decile edges of each predictor over the holdout set.
DECILE_EDGES = f"""
holdout_values AS (
    UNPIVOT ({HOLDOUT}) ON amount_mean, avg_momentum, max_velocity INTO NAME feature VALUE x
),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM holdout_values GROUP BY feature)
)"""
DECILE_INDEX = "len([edge FOR edge IN edges IF edge < x])"

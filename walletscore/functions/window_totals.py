"""Per-account trailing-window totals within a task, computed without materializing the windows.

An account's total momentum is the sum of each amount times the number of windows containing it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KEY = ["account_id", "transaction_id"]
_ORDER = [
    (name, "ascending") for name in ("account_id", "micros", "transaction_id", "amount")
]


def _get_latest_revisions(rows: pa.Table) -> pa.Table:
    """Keep the latest ``revision`` per account and transaction ID, then drop null timestamps."""
    updates = rows.filter(pc.greater(rows["revision"], pc.min(rows["revision"])))
    max_revisions = updates.group_by(_KEY, use_threads=False).aggregate(
        [("revision", "max")]
    )
    rows = rows.join(max_revisions, _KEY, use_threads=False)
    is_latest = pc.equal(rows["revision"], rows["revision_max"]).fill_null(True)
    return rows.filter(pc.and_(is_latest, rows["micros"].is_valid()))


def compute_account_totals(rows: pa.Table, window_micros: int, scale: int) -> pa.Table:
    """Aggregate the latest revisions by account, using trailing windows of ``window_micros``.

    Input amounts are unscaled integers; their totals are decimals with the given ``scale``.
    """
    rows = _get_latest_revisions(rows).combine_chunks().sort_by(_ORDER)
    account_ids = rows["account_id"].to_numpy()
    micros = rows["micros"].to_numpy()
    _, group_starts, group_idx = np.unique(
        account_ids, return_index=True, return_inverse=True
    )

    # Rank the timestamps so that account and time fit in one integer key for any time range.
    time_order = micros.argsort()
    key_offsets = group_idx * (len(rows) + 1)
    sorted_micros = micros[time_order]
    row_keys = key_offsets.copy()
    cutoff_keys = key_offsets.copy()
    row_keys[time_order] += sorted_micros.searchsorted(sorted_micros, "right")
    cutoff_keys[time_order] += sorted_micros.searchsorted(
        sorted_micros - window_micros, "right"
    )
    window_start = row_keys.searchsorted(cutoff_keys, "right")
    row_idx = np.arange(len(rows))
    windows_per_row = window_start.searchsorted(row_idx, "right") - row_idx

    has_amount = rows["amount"].is_valid().cast(pa.int64()).to_numpy()
    has_id = rows["transaction_id"].is_valid().cast(pa.int64()).to_numpy()
    cumulative_counts = np.concatenate([[0], has_amount.cumsum()])
    velocity = cumulative_counts[1:] - cumulative_counts[window_start]
    unscaled_amounts = rows["amount"].fill_null(0).to_numpy()
    if (np.abs(unscaled_amounts, dtype=float) * windows_per_row).sum() >= 2.0**62:
        # Fall back to Python integers to avoid int64 overflow.
        unscaled_amounts = unscaled_amounts.astype(object)

    def sum_as_decimal(values: np.ndarray) -> pa.Array:
        sums = pa.array(
            np.add.reduceat(values, group_starts).tolist(), pa.decimal128(38)
        )
        return sums.view(pa.decimal128(38, scale))

    return pa.table(
        {
            "account_id": rows["account_id"].take(group_starts),
            "txn_count": np.add.reduceat(has_id, group_starts),
            "amount_total": sum_as_decimal(unscaled_amounts),
            "amount_count": np.add.reduceat(has_amount, group_starts),
            "momentum_total": sum_as_decimal(unscaled_amounts * windows_per_row),
            "momentum_count": np.add.reduceat(velocity.clip(max=1), group_starts),
            "max_velocity": np.maximum.reduceat(velocity, group_starts),
        }
    )

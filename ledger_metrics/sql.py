"""Access for SQL users: views of the datasets, and the block-time summary as a table function."""

from pyspark.sql import DataFrame

from ledger_metrics.operators.distribution import PERCENTILES
from ledger_metrics.sources.store import Store

# Like ``operators.distribution.exact_summary``, this ranks the distinct deltas within buckets and adds
# the rows of the buckets below, so that no task holds all of them. The join is null-safe so that it adds
# no filter to one use of ``counted``; both then share a single scan.
SUMMARY_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_block BIGINT, end_block BIGINT)
RETURNS TABLE (
    row_count BIGINT, p50_ms DOUBLE, p90_ms DOUBLE, p99_ms DOUBLE, mean_ms DOUBLE, stddev_ms DOUBLE, max_ms BIGINT
)
RETURN
WITH counted AS (
    SELECT delta_since_parent_ms AS delta, shiftright(delta_since_parent_ms, 14) AS bucket, count(*) AS weight
    FROM {view}
    WHERE (start_block IS NULL OR block_number >= start_block) AND (end_block IS NULL OR block_number <= end_block)
    GROUP BY delta_since_parent_ms
), buckets AS (
    SELECT bucket,
           sum(sum(weight)) OVER (ORDER BY bucket) - sum(weight) AS below,
           sum(sum(weight)) OVER () AS size,
           sum(sum(double(delta) * weight)) OVER () / sum(sum(weight)) OVER () AS mean
    FROM counted
    GROUP BY bucket
), ranked AS (
    SELECT delta, weight, size, mean, below + sum(weight) OVER (PARTITION BY counted.bucket ORDER BY delta) AS rank
    FROM counted JOIN buckets ON counted.bucket <=> buckets.bucket
)
SELECT coalesce(sum(weight), 0), {percentiles}, max(mean),
       sqrt(try_divide(sum(weight * power(delta - mean, 2)), sum(weight) - 1)), max(delta)
FROM ranked
"""

PERCENTILE_SQL = """
min(delta) FILTER (WHERE rank > floor({position})) * (1 - max({position} % 1))
    + min(delta) FILTER (WHERE rank > ceil({position})) * max({position} % 1)
"""


def register_summary_function(
    block_times: DataFrame, name: str = "block_time_summary"
) -> None:
    """Make ``SELECT * FROM <name>(start, end)`` give exact statistics of these rows; a null bound is open."""
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot name a function")
    view = f"{name}_rows"
    block_times.createOrReplaceTempView(view)
    percentiles = ",".join(
        PERCENTILE_SQL.format(position=f"({q}D * (size - 1))")
        for q in PERCENTILES.values()
    )
    block_times.sparkSession.sql(
        SUMMARY_FUNCTION_SQL.format(name=name, view=view, percentiles=percentiles)
    )


def register(store: Store) -> None:
    """Create the views ``block_times`` and ``offline_operators``, and the consensus chain's summary function."""
    store.read_block_times().createOrReplaceTempView("block_times")
    store.read_offline_events().createOrReplaceTempView("offline_operators")
    register_summary_function(store.read_block_times(store.settings.consensus_chain))

SELECT block_number, bundle_index, slot, produced_after, in_future, age > 5 AS stale FROM {{dated_bundles}}

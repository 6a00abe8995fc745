"""Brute-force Python checks for queries whose expected results cannot be expressed in SQL.

Each check is named after its query and takes the query's result rows and the folder of input tables.
"""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import timedelta
from itertools import groupby, pairwise
from pathlib import Path
from tempfile import TemporaryDirectory

from ledger_metrics.plans import plain_sql
from ledger_metrics.schemas import RAW_BLOCKS
from tests.builders import day_of, wall_clock, write_parquet_file
from tests.compare import assert_same_rows, run_sql

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def _query_as_dicts(folder: Path, statement: str) -> list[dict]:
    columns, rows = run_sql(folder, statement)
    return [dict(zip(columns, row)) for row in rows]


def _group_rows(rows: Iterable[dict], get_keys: Callable[[dict], Iterable]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        for key in get_keys(row):
            groups[key].append(row)
    return groups


def _assert_rows(rows: list[dict], expected: Iterable[tuple]) -> None:
    assert_same_rows([tuple(row.values()) for row in rows], expected)


def _check_distributions(
    rows: list[dict],
    folder: Path,
    key_col: str | None,
    get_keys: Callable,
    error: float,
) -> None:
    """Assert that exact statistics match and each percentile has a rank error of at most ``error``."""
    stored = _query_as_dicts(folder, "SELECT * FROM stored_block_times")
    groups = _group_rows(
        stored,
        lambda row: [
            (row["chain"], key) for key in get_keys(wall_clock(row["timestamp_ms"]))
        ],
    )
    assert Counter((row["chain"], row.get(key_col)) for row in rows) == Counter(
        list(groups)
    )
    for row in rows:
        deltas = sorted(
            member["delta_since_parent_ms"]
            for member in groups[row["chain"], row.get(key_col)]
        )
        n = len(deltas)
        stddev = statistics.stdev(deltas) if len(deltas) > 1 else None
        expected = {
            "row_count": n,
            "mean_ms": statistics.fmean(deltas),
            "stddev_ms": stddev,
            "jitter_ms": stddev,
            "max_ms": deltas[-1],
            "outliers": sum(delta > 18_000 for delta in deltas),
        }
        columns = [name for name in expected if name in row]
        assert_same_rows(
            [tuple(row[name] for name in columns)],
            [tuple(expected[name] for name in columns)],
        )
        for name, q in QUANTILES.items():
            min_rank = max(1, math.floor((q - error) * n))
            max_rank = min(n, math.ceil((q + error) * n) + 1)
            assert deltas[min_rank - 1] <= row[name] <= deltas[max_rank - 1]
        assert row["p50_ms"] <= row["p90_ms"] <= row["p99_ms"] <= row["max_ms"]


def _truncate_to_hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def inspect_block_times(rows, folder):
    _check_distributions(rows, folder, None, lambda ts: [None], 0.002)


def sliding_percentiles(rows, folder):
    _check_distributions(
        rows,
        folder,
        "window_start",
        lambda ts: [_truncate_to_hour(ts) - timedelta(hours=h) for h in range(24)],
        0.005,
    )


def percentile_rollup(rows, folder):
    _check_distributions(
        rows,
        folder,
        "period",
        lambda ts: [f"{ts:%Y-%m-%d}", f"{ts:%Y-%m}", "all"],
        0.005,
    )


def stream_window_metrics(rows, folder):
    _check_distributions(
        rows, folder, "window_start", lambda ts: [_truncate_to_hour(ts)], 0.005
    )


def _assert_columns_match_sql(rows: list[dict], folder: Path, statement: str) -> None:
    columns, expected = run_sql(folder, plain_sql(statement))
    assert_same_rows([tuple(row[name] for name in columns) for row in rows], expected)


def stream_closed_windows(rows, folder):
    stream_window_metrics(rows, folder)
    _assert_columns_match_sql(rows, folder, "window_lateness")


def stream_progress_log(rows, folder):
    _assert_columns_match_sql(rows, folder, "head_accounts")
    chain_count = len(
        _query_as_dicts(
            folder,
            "SELECT DISTINCT chain FROM head_feed WHERE timestamp_ms IS NOT NULL",
        )
    )
    for row in rows:
        assert row["peak_state_rows"] == chain_count and row["batches"] == (
            3 if row["heads"] else 0
        )


def operator_participation_approx(rows, folder):
    groups = _group_rows(
        _query_as_dicts(folder, "SELECT * FROM bundles"),
        lambda row: [
            (row["domain_id"], str(day_of(row["slot"] * 1000))),
            (row["domain_id"], "all"),
        ],
    )
    assert sorted((row["domain_id"], row["period"]) for row in rows) == sorted(groups)
    for row in rows:
        bundles = groups[row["domain_id"], row["period"]]
        heights = [bundle["block_number"] for bundle in bundles]
        assert (row["first_block"], row["last_block"]) == (min(heights), max(heights))
        for metric, column in [
            ("active_operators", "operator_id"),
            ("won_slots", "slot"),
            ("carrying_blocks", "block_number"),
        ]:
            exact_count = len({bundle[column] for bundle in bundles})
            assert abs(row[metric] - exact_count) <= max(2, 0.05 * exact_count)


def spot_check_sample(rows, folder):
    slots = {
        row["block_number"]: row["slot"]
        for row in _query_as_dicts(folder, "SELECT * FROM block_slots")
    }
    eligible = {
        row["block_number"]: row
        for row in _query_as_dicts(folder, plain_sql("newest_rows"))
        if row["chain"] == "consensus"
        and row["block_number"] in slots
        and row["block_number"] - 1 in slots
    }
    blocks_by_day = _group_rows(
        eligible.values(), lambda row: [day_of(row["timestamp_ms"])]
    )
    assert Counter(row["day"] for row in rows) == {
        day: min(20, len(blocks)) for day, blocks in blocks_by_day.items()
    }
    assert len({row["block_number"] for row in rows}) == len(rows)
    relative_ranks = []
    for row in rows:
        height, blocks = row["block_number"], blocks_by_day[row["day"]]
        delta = eligible[height]["delta_since_parent_ms"]
        expected = 1000 * (slots[height] - slots[height - 1])
        assert eligible[height] in blocks
        assert list(row.values())[2:] == [
            len(blocks),
            delta,
            expected,
            delta - expected,
        ]
        relative_ranks.append(
            (sum(block["block_number"] < height for block in blocks) + 0.5)
            / len(blocks)
        )
    assert not rows or abs(statistics.fmean(relative_ranks) - 0.5) <= 1.2 / math.sqrt(
        len(rows)
    )


def block_time_regimes(rows, folder):
    """Assert that regime intervals cover each chain's blocks without overlap and match those blocks' statistics."""
    blocks = _group_rows(
        _query_as_dicts(folder, plain_sql("newest_rows")), lambda row: [row["chain"]]
    )
    assert sum(row["blocks"] for row in rows) == sum(map(len, blocks.values()))
    for chain, intervals in _group_rows(rows, lambda row: [row["chain"]]).items():
        intervals.sort(key=lambda interval: interval["started_ms"])
        assert all(
            earlier["ended_ms"] < later["started_ms"]
            for earlier, later in pairwise(intervals)
        )
        for interval in intervals:
            interval_blocks = [
                row
                for row in blocks[chain]
                if interval["started_ms"] <= row["timestamp_ms"] <= interval["ended_ms"]
            ]
            assert interval["blocks"] == len(interval_blocks)
            assert math.isclose(
                interval["mean_ms"],
                statistics.fmean(
                    row["delta_since_parent_ms"] for row in interval_blocks
                ),
            )
            assert interval["regime"] == "normal" or (
                interval["regime"] == "slow" and interval["z_score"] >= 4
            )


def _build_block_tree(folder: Path) -> list[dict]:
    blocks = {}
    for row in _query_as_dicts(
        folder,
        "SELECT chain, hash, parent_hash, block_number, arrival_id FROM head_feed ORDER BY arrival_id",
    ):
        blocks.setdefault(
            (row["chain"], row["hash"]), {**row, "depth": 1, "size": 1, "children": []}
        )
    for child in sorted(blocks.values(), key=lambda row: -row["block_number"]):
        parent = blocks.get((child["chain"], child["parent_hash"]))
        if parent and parent["block_number"] == child["block_number"] - 1:
            parent["depth"] = max(parent["depth"], child["depth"] + 1)
            parent["size"] += child["size"]
            parent["children"].append(child)
    return list(blocks.values())


def head_confirmations(rows, folder):
    _assert_rows(
        rows,
        [
            (b["chain"], b["hash"], b["block_number"], b["depth"] - 1, b["depth"] > 64)
            for b in _build_block_tree(folder)
        ],
    )


def abandoned_forks(rows, folder):
    expected = []
    for parent in _build_block_tree(folder):
        ranked = sorted(
            parent["children"], key=lambda child: (-child["depth"], child["arrival_id"])
        )
        for fork in ranked[1:]:
            branch_stats = fork["depth"], fork["size"], fork["depth"] > 64
            expected.append(
                (
                    fork["chain"],
                    fork["hash"],
                    fork["block_number"],
                    ranked[0]["hash"],
                    *branch_stats,
                )
            )
    _assert_rows(rows, expected)


def bundle_acceptance_by_operator(rows, folder):
    """Verify per-operator outcome counts by applying the acceptance rules to each bundle in order."""
    bundles = _query_as_dicts(
        folder,
        f"SELECT * FROM ({plain_sql('dated_bundles')}) ORDER BY block_number, bundle_index",
    )
    expected = []
    for operator, operator_bundles in _group_rows(
        bundles, lambda row: [row["operator_id"]]
    ).items():
        counts = dict.fromkeys(
            ["accepted", "slot_too_low", "equivocated", "in_future", "in_past"], 0
        )
        max_slot = -1
        for _, block_bundles in groupby(
            operator_bundles, lambda row: row["block_number"]
        ):
            accepted_slots = set()
            for bundle in block_bundles:
                rules = {
                    "slot_too_low": bundle["slot"] <= max_slot,
                    "equivocated": bundle["slot"] in accepted_slots,
                    "in_future": bundle["in_future"],
                    "in_past": bundle["age"] > 5,
                }
                outcome = next(
                    (name for name, violated in rules.items() if violated), "accepted"
                )
                counts[outcome] += 1
                if outcome == "accepted":
                    accepted_slots.add(bundle["slot"])
            max_slot = max([max_slot, *accepted_slots])
        expected.append((operator, len(operator_bundles), *counts.values()))
    _assert_rows(rows, expected)


def _bisect(shares: list[float], target: float) -> float:
    low, high = 0.0, 10.0
    for _ in range(60):
        mid = (low + high) / 2
        meets_target = (
            1 - math.prod(1 - min(1, mid * share) for share in shares) >= target
        )
        low, high = (low, mid) if meets_target else (mid, high)
    return high


def size_slot_probability(rows, folder):
    operator_epochs = _query_as_dicts(folder, "SELECT DISTINCT * FROM operator_epochs")
    expected = []
    for epoch, operators in _group_rows(
        operator_epochs, lambda row: [(row["domain_id"], row["epoch_index"])]
    ).items():
        stakes = [int(operator["stake"]) for operator in operators]
        for percent in (50, 60, 70, 75, 80, 85, 90, 92, 95, 98, 99):
            target = percent / (600 - 5 * percent)
            b = (
                _bisect([stake / sum(stakes) for stake in stakes], target)
                if any(stakes)
                else None
            )
            expected.append(
                (*epoch, percent, target, -math.log(1 - target), b, b and b > 1)
            )
    _assert_rows(rows, expected)


def _is_list_of(value, predicate: Callable) -> bool:
    return value is None or (
        isinstance(value, list)
        and all(item is None or predicate(item) for item in value)
    )


def _is_block(document) -> bool:
    def is_nullable_string(value):
        return value is None or isinstance(value, str)

    def is_long(value):
        return type(value) is int and -(2**63) <= value < 2**63

    def make_struct_validator(string_fields, array_field=None):
        return lambda item: (
            isinstance(item, dict)
            and all(is_nullable_string(item.get(key)) for key in string_fields)
            and _is_list_of(item.get(array_field), is_nullable_string)
        )

    return (
        isinstance(document, dict)
        and all(
            isinstance(document.get(key), str)
            for key in ("chain", "hash", "parent_hash")
        )
        and is_long(document.get("block_number"))
        and (
            document.get("state_timestamp_ms") is None
            or is_long(document["state_timestamp_ms"])
        )
        and _is_list_of(
            document.get("extrinsics"),
            make_struct_validator(["section", "method"], "args"),
        )
        and _is_list_of(
            document.get("events"), make_struct_validator(["section", "method"], "data")
        )
        and _is_list_of(
            document.get("digest_logs"),
            make_struct_validator(["kind", "engine_id", "data"]),
        )
    )


def load_block_dump(rows, folder):
    expected, seen = [], set()
    for line in _query_as_dicts(
        folder, "SELECT * FROM block_dump_lines ORDER BY line_id"
    ):
        try:
            block = json.loads(line["line_text"] or "")
        except json.JSONDecodeError:
            block = None
        if not _is_block(block):
            expected.append((line["line_id"], False, *[None] * 7))
            continue
        key = block["chain"], block["block_number"]
        lengths = (
            len(block.get(name) or [])
            for name in ("extrinsics", "events", "digest_logs")
        )
        expected.append(
            (line["line_id"], True, *key, block["hash"], *lengths, key in seen)
        )
        seen.add(key)
    _assert_rows(rows, expected)


def backfill_from_export(rows, folder):
    blocks = {
        (row["chain"], row["block_number"]): row
        for row in _query_as_dicts(folder, "SELECT * FROM raw_blocks")
    }
    for line in _query_as_dicts(
        folder, "SELECT * FROM block_dump_lines ORDER BY line_id"
    ):
        with suppress(json.JSONDecodeError):
            if _is_block(block := json.loads(line["line_text"] or "")):
                blocks.setdefault((block["chain"], block["block_number"]), block)
    with TemporaryDirectory() as temp_dir:
        write_parquet_file(
            Path(temp_dir, "raw_blocks.parquet"), RAW_BLOCKS, blocks.values()
        )
        statements = (
            plain_sql(f"backfill_{chain}_block_times")
            for chain in ("consensus", "domain")
        )
        expected = [
            row
            for statement in statements
            for row in _query_as_dicts(temp_dir, statement)
        ]
    _assert_rows(rows, [tuple(map(row.get, rows[0])) for row in expected])


def _check_report_cells(
    rows: list[dict],
    folder: Path,
    sections: dict[str, str],
    single_row_sections: set[str],
) -> None:
    """Compare report cells with SQL. ``sections`` maps each section to its statement, keyed by the first column."""
    expected = []
    for section, statement in sections.items():
        for row in _query_as_dicts(folder, plain_sql(statement)):
            item = (
                "all"
                if section in single_row_sections
                else str(row.pop(next(iter(row))))
            )
            for metric, value in row.items():
                if isinstance(value, (int, float)) or (
                    value is None and metric.startswith("avg_")
                ):
                    expected.append(
                        (
                            section,
                            item,
                            metric,
                            value if value is None else float(value),
                        )
                    )
    _assert_rows(rows, expected)


def offline_operator_report(rows, folder):
    names = """offline_totals offline_daily most_flagged_operators operator_performance shortfall_severity
        production_buckets shortfall_histogram threshold_parameters offline_by_hour offline_rolling_7d
        recent_offline_events""".split()
    _check_report_cells(
        rows,
        folder,
        dict(zip(names, names)),
        {"offline_totals", "threshold_parameters"},
    )


def offline_measurement_report(rows, folder):
    sections = {
        "quick_summary": "offline_quick_summary",
        "daily_counts": "offline_daily_counts",
        "time_of_day": "offline_time_of_day",
        "recent_brief": "recent_offline_brief",
        **{
            name: name
            for name in (
                "threshold_analysis",
                "operator_leaderboard",
                "severity_with_offline",
                "miss_categories",
            )
        },
    }
    _check_report_cells(rows, folder, sections, {"quick_summary", "threshold_analysis"})


def area_under_curve(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties counting as half."""
    concordant_pairs = negatives = positives = 0
    for _, ties in groupby(sorted(scores_and_labels), lambda pair: pair[0]):
        label_counts = Counter(label for _, label in ties)
        concordant_pairs += label_counts[True] * (negatives + label_counts[False] / 2)
        negatives = negatives + label_counts[False]
        positives = positives + label_counts[True]
    return concordant_pairs / (positives * negatives)


def offline_risk_model(rows, folder):
    """Verify the holdout split. Given enough examples, also check calibration and AUC versus a previous-epoch baseline."""
    detections = {
        (r["domain_id"], r["epoch_index"], r["operator_id"]): r
        for r in _query_as_dicts(folder, plain_sql("detect_offline"))
    }
    holdout_epochs = set()
    for domain, epochs in groupby(
        sorted({key[:2] for key in detections}), lambda epoch: epoch[0]
    ):
        sorted_epochs = list(epochs)
        holdout_epochs.update(sorted_epochs[4 * len(sorted_epochs) // 5 :])
    examples = [
        (*key, row["flagged"])
        for key, row in detections.items()
        if row["checked"] and key[:2] in holdout_epochs
    ]
    assert_same_rows([tuple(row.values())[:4] for row in rows], examples)
    assert all(0 <= row["risk"] <= 1 for row in rows)

    flagged_count = sum(row["flagged"] for row in rows)
    if min(flagged_count, len(rows) - flagged_count) >= 100:
        baseline = [
            (detections.get((d, e - 1, o), {}).get("flagged", False), label)
            for d, e, o, label in examples
        ]
        assert area_under_curve(
            (row["risk"], row["flagged"]) for row in rows
        ) >= area_under_curve(baseline)
        assert (
            abs(
                statistics.fmean(row["risk"] for row in rows)
                - flagged_count / len(rows)
            )
            <= 0.08
        )

"""Small, deliberately corrupted synthetic versions of all input tables, generated from a seed.

Heights, slots, epochs and arrival ids all cross a multiple of 65,536, the bucket boundary of the ordered
operators, and the timestamps cross both midnight and a daylight saving time transition.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

from ledger_metrics.sources.tables import TABLE_SCHEMAS
from tests import builders as build

PARTITION_BOUNDARY = 65_536
CHAINS = ("consensus", "domain", "side chain/2")
HEIGHTS = [
    *range(0, 9),
    *range(PARTITION_BOUNDARY - 70, PARTITION_BOUNDARY + 90),
    *range(3 * PARTITION_BOUNDARY - 40, 3 * PARTITION_BOUNDARY + 110),
]
LAST_STORED_HEIGHT = PARTITION_BOUNDARY + 50
EPOCHS = [0, 1, 2, *range(PARTITION_BOUNDARY - 12, PARTITION_BOUNDARY + 13)]

# 2024-03-09T22:00Z, a few hours before daylight saving time starts in North America.
START_OFFSET_MS = 1_710_021_600_000 - build.T0


class MessyTables:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.times = {
            height: START_OFFSET_MS + index * 400_000
            for index, height in enumerate(HEIGHTS)
        }
        self.stored: list[dict] = []

    def write(self, output_dir: Path) -> None:
        for name, schema in TABLE_SCHEMAS.items():
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            build.write_parquet_file(output_dir / f"{name}.parquet", schema, rows)

    def rarely(self, probability: float = 0.08) -> bool:
        return self.random.random() < probability

    def mostly(self, default, *edge_cases):
        return self.pick(edge_cases) if self.rarely(0.15) else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + [row for row in rows if self.rarely()]
            + [self.pick(rows)] * (len(rows) // 4)
        )

    def at(self, height: int) -> int:
        return self.times[height] + self.random.randrange(-500_000, 100_000)

    def link(self, height: int) -> str | None:
        return self.mostly(
            f"c{height}",
            None,
            None,
            "",
            f"C{height}",
            f"c{height - 1}",
            f"c{height - 5}",
            "unknown",
        )

    def number(self, value: int):
        return (
            value
            if not self.rarely(0.04)
            else self.pick([None, "", "n/a", -1, 1.5, " 7", "7\n", "1" * 16, "007"])
        )

    def events(self, height: int) -> list[dict] | None:
        events = [build.BUNDLE_EVENT] * self.random.randrange(4)
        events += [
            item
            for item in (
                build.SEGMENT_EVENT,
                build.event("Domains.BundleStored"),
                None,
                {},
            )
            if self.rarely()
        ]
        index = HEIGHTS.index(height)
        for domain in (0, 0, 1, 5):
            if index % 12 == 0 and self.rarely(0.7):
                events.append(
                    build.epoch_completed_event(
                        self.number(domain), self.number(EPOCHS[index // 12])
                    )
                )
        for _ in range(
            self.random.randrange(6) if index % 12 == 0 or self.rarely() else 0
        ):
            fields = (
                self.random.randrange(9),
                self.pick([0, 0, 1, 2]),
                self.random.randrange(40),
            )
            event = build.operator_offline_event(
                *map(
                    self.number,
                    (*fields, self.pick([0, 32, 160, 4000]), self.random.randrange(60)),
                )
            )
            truncated = {**event, "data": [*event["data"][:3], event["data"][3][:-1]]}
            events += self.mostly(
                [event],
                [event, event],
                [truncated],
                [{**event, "data": event["data"][:2]}],
            )
        self.random.shuffle(events)
        return self.mostly(events, None, [])

    def digest_logs(self, height: int) -> list[dict] | None:
        matching_log = build.link_log(self.link(height))
        other_logs = [
            build.link_log("seal", kind="Seal"),
            build.link_log("other", engine_id="0x00"),
            None,
        ]
        return self.mostly(
            [matching_log],
            None,
            [],
            [*other_logs, matching_log],
            [matching_log, build.link_log("second")],
            other_logs,
        )

    def raw_block(self, chain: str, height: int) -> dict:
        ms = build.T0 + self.at(height)
        call = build.timestamp_call(ms)
        edge_cases = (
            None,
            [],
            [build.timestamp_call()],
            [build.timestamp_call("0x1f"), call],
            [None, call, build.timestamp_call(5)],
        )
        return {
            **build.header(height, chain),
            "parent_hash": (
                f"{chain[0]}{height - 1}"
                if not self.rarely()
                else f"{chain[0].upper()}{height - 1}"
            ),
            "extrinsics": self.mostly([call], *edge_cases),
            "state_timestamp_ms": self.pick([None, ms + 1]),
            "events": self.events(height),
            "digest_logs": self.digest_logs(height),
        }

    def raw_blocks(self) -> list[dict]:
        return self.with_copies(
            [
                self.raw_block(c, h)
                for c in CHAINS
                for h in HEIGHTS
                if not self.rarely(0.04)
            ]
        )

    def block_dump_lines(self) -> list[dict]:
        lines = [None, "", "  ", "null", "[]", "7", "{}", "connection lost"]
        for height in HEIGHTS[:120]:
            block = self.raw_block(self.pick(CHAINS), height)
            text = json.dumps(block)
            key = self.pick(list(block))
            corrupt_value = self.pick(
                [
                    None,
                    "7",
                    7,
                    7.0,
                    2**63,
                    True,
                    {},
                    [7],
                    [{"data": 7, "args": [7]}],
                    [[]],
                ]
            )
            variants = [
                text[: self.random.randrange(len(text))],
                text + self.pick([" ", text, "]", " x", ',"x"']),
                text.replace('"', "'"),
                text.replace('"chain"', self.pick(['"Chain"', '"\\u0063hain"'])),
                json.dumps({**block, key: corrupt_value}),
                json.dumps(
                    {name: value for name, value in block.items() if name != key}
                ),
                json.dumps(
                    {"note": {"chain": [1]}, **block},
                    sort_keys=True,
                    separators=(" , ", " : "),
                ),
            ]
            lines += self.random.sample([text, *variants], 2)
        ids = self.random.sample(range(10**6), len(lines))
        return [
            {"line_id": line_id, "line_text": text} for line_id, text in zip(ids, lines)
        ]

    def head_feed(self) -> list[dict]:
        heads_by_chain = {chain: [] for chain in CHAINS}
        rows = []
        received_ms = build.T0 + START_OFFSET_MS
        for height in HEIGHTS:
            for chain, seen_heads in heads_by_chain.items():
                heads = [] if self.rarely(0.005) else [build.header(height, chain)]
                while seen_heads and self.rarely(0.25):
                    parent = self.pick(seen_heads[-6:])
                    step = self.mostly(1, 0, 2)
                    fork = {
                        "hash": f"rival{len(rows)}-{len(heads)}",
                        "parent_hash": parent["hash"],
                    }
                    heads.append(
                        {
                            **parent,
                            **fork,
                            "block_number": parent["block_number"] + step,
                        }
                    )
                seen_heads += heads
                if seen_heads and self.rarely():
                    heads.append(
                        {
                            **self.pick(seen_heads[-3:]),
                            **self.mostly({}, {"parent_hash": "changed"}),
                        }
                    )
                for head in heads:
                    received_ms += self.mostly(1000, 0, 299_000, 600_000, -1_500_000)
                    fields = {
                        "arrival_id": PARTITION_BOUNDARY - 900 + 3 * len(rows),
                        "received_at": build.wall_clock(received_ms)
                        + timedelta(microseconds=self.mostly(0, 1)),
                        "timestamp_ms": (
                            None if self.rarely() else build.T0 + self.at(height)
                        ),
                        "events": self.events(height),
                        "digest_logs": self.digest_logs(height),
                    }
                    rows.append({**head, **fields})
        return rows

    def filed(self, row: dict) -> dict:
        return {**row, "folder_date": row["date"] - timedelta(days=self.mostly(0, 1))}

    def stored_block_times(self) -> list[dict]:
        for chain in CHAINS:
            for height in HEIGHTS[2 : HEIGHTS.index(LAST_STORED_HEIGHT)]:
                for run in range(self.pick([0, 0, 1, 1, 1, 1, 1, 2, 3])):
                    row = build.block_time(
                        height,
                        self.at(height),
                        self.mostly(
                            self.random.randrange(15_000),
                            0,
                            -500,
                            -501,
                            18_000,
                            18_001,
                            70_000,
                            9_000_000,
                        ),
                        chain,
                        hash=self.mostly(
                            f"{chain[0]}{height}",
                            f" C{height}",
                            f"{chain[0]}{height - 1}",
                        ),
                        ingestion_ts_ms=run,
                        contained_store_segment_headers=self.pick([None, True, False]),
                        bundle_count=self.pick([None, 0, 3, 11]),
                        consensus_block_hash=self.link(height),
                    )
                    self.stored.append(self.filed(row))
        return self.with_copies(self.stored)

    def stored_offline_events(self) -> list[dict]:
        rows = []
        for index, epoch in enumerate(EPOCHS):
            for domain in (0, 1, 4):
                hosts = [(0, 1, 2), (2, 3), (4, 5), (6,), (7,), (99,)]
                for operator in [
                    operator for host in hosts if self.rarely(0.3) for operator in host
                ]:
                    counts = self.pick(
                        [
                            (0, 75, 48),
                            (0, 0, 0),
                            (8, 32, 14),
                            (3, 4000, 6),
                            (50, 100, 45),
                            (75, 100, 85),
                        ]
                    )
                    keys = {
                        "domain_id": domain,
                        "epoch_index": epoch,
                        "operator_id": operator,
                    }
                    row = build.offline_event_row(
                        *counts,
                        START_OFFSET_MS + index**2 * 1_800_000,
                        block_number=HEIGHTS[4 * index],
                        **keys,
                    )
                    rows += [
                        self.filed({**row, "ingestion_ts_ms": run})
                        for run in range(self.mostly(1, 2))
                    ]
        return self.with_copies(rows)

    def operator_epochs(self) -> list[dict]:
        rows = []
        for domain in (0, 1, 2):
            for epoch in EPOCHS:
                b_num, b_den = self.mostly(
                    self.pick([(1, 1), (1, 3)]), (0, 1), (1, 0), (30, 10)
                )
                stake_unit = self.mostly(self.pick([1, 10**24 + 7]), 0)
                equal_stakes = self.rarely(0.4)
                for operator in self.random.sample(range(8), self.mostly(8, 1, 3, 7)):
                    stake = stake_unit * (
                        1 if equal_stakes else self.random.randrange(30)
                    ) + (self.mostly(0, 1) if stake_unit else 0)
                    fields = {
                        "submitted_bundles": self.pick([None, 0, 5, 48, 80, 700]),
                        "b_num": b_num,
                    }
                    operator_b_den = 0 if self.rarely(0.01) else b_den
                    rows.append(
                        build.operator_epoch_row(
                            operator,
                            stake,
                            epoch,
                            domain_id=domain,
                            b_den=operator_b_den,
                            **fields,
                        )
                    )
        return self.with_copies(rows)

    def slot(self, height: int) -> int:
        return 20_000 * PARTITION_BOUNDARY + 6 * (height - PARTITION_BOUNDARY)

    def bundles(self) -> list[dict]:
        rows = []
        for height in HEIGHTS:
            for index in self.random.sample(range(9), self.random.randrange(7)):
                slot = self.slot(height) + self.mostly(
                    -self.random.randrange(4), -31, -36, -100, 4, 5, 20, -(10**6)
                )
                fields = {
                    "domain_id": self.pick([0, 0, 1, 2, 3]),
                    "missed_upgrades": self.mostly(None, 0, 1, 3),
                    "size_bytes": self.pick([None, 10, 100, 101]),
                    "weight": self.pick([None, 5, 10**15]),
                }
                rows.append(
                    build.bundle_row(
                        height, index, self.pick([7, 7, 1, 2]), slot, **fields
                    )
                )
        return self.with_copies(rows)

    def block_slots(self) -> list[dict]:
        return [
            {
                "block_number": height,
                "slot": self.slot(height) + self.mostly(0, -6, -20, 9),
                "future_slot": self.mostly(self.slot(height) + 4, None),
            }
            for height in HEIGHTS[1:]
            if not self.rarely()
        ]

    def link_updates(self) -> list[dict]:
        rows = [
            {
                "update_id": update_id,
                "block_number": self.pick(HEIGHTS[:150]),
                "consensus_block_hash": self.pick(
                    [None, "", f"C{update_id}", f"c{update_id}"]
                ),
                "resolved_at": build.wall_clock(build.T0 + self.random.randrange(3)),
            }
            for update_id in range(400)
        ]
        return self.with_copies(rows)

    def explorer_blocks(self) -> list[dict]:
        rows = []
        for row in self.stored[::3]:
            timestamp = build.wall_clock(row["timestamp_ms"])
            explorer_row = {
                "block_number": self.mostly(row["block_number"], 10**9),
                "hash": self.pick(
                    [row["hash"], f" {row['hash'].upper()} ", "other", None]
                ),
                "block_time": self.pick(
                    [
                        timestamp,
                        timestamp + timedelta(microseconds=999),
                        timestamp - timedelta(microseconds=1),
                        None,
                    ]
                ),
            }
            rows.append({"chain": row["chain"], **explorer_row})
        return rows

    def domain_configs(self) -> list[dict]:
        fractions = {0: (1, 1), 1: (1, 10), 2: (1, 0), 9: (2, 3)}
        limits = {"max_block_size": 605, "max_block_weight": 6 * 10**15 + 5}
        return [
            {"domain_id": key, "b_num": num, "b_den": den, **limits}
            for key, (num, den) in fractions.items()
        ]

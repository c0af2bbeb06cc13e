"""Synthetic edge-case data in which nearly every value is null, duplicate, extreme or malformed."""

import json
import random
from datetime import date, datetime

from kerbwatch.queries.inputs import SOURCE_TABLES, STATE_TABLES
from kerbwatch.schemas import AMOUNT_FIELDS
from tests.support import BUS_LANE, SPEEDING, make_ticket, write_parquet

AMOUNT_TEXTS = [
    None,
    "",
    "0",
    "0",
    "45",
    "45",
    "65.5",
    " 1.005",
    "-20",
    "$5",
    "4.5e1",
    "1e30",
]
DATE_TEXTS = [
    None,
    "junk",
    "0001-01-01",
    "9999-12-31T23:59:59Z",
    "02/30/2025",
    "13/01/2025",
]
DATE_TEXTS += [
    "2025-03-31 23:59:59.999999",
    "Jul 1, 2024",
    "8/31/2025 7:05",
    "20250401",
]
NAME_TEXTS = [
    None,
    "\u3000",
    "NA",
    "na",
    "é",
    "😀",
    "～",
    'a,"b"\n\\',
    BUS_LANE,
    f" {SPEEDING}",
]


def write_edge_case_folder(output_dir):
    rng = random.Random(11)

    def make_record():
        # About a third of the records have a null, blank or placeholder key.
        key = rng.choice(
            [None, " ", "VOID", *(f"{rng.randrange(60):03}" for _ in range(6))]
        )
        fields = {"summons_number": key, "issue_date": rng.choice(DATE_TEXTS)}
        fields |= {name: rng.choice(AMOUNT_TEXTS) for name in AMOUNT_FIELDS}
        fields |= {name: rng.choice(NAME_TEXTS) for name in ("violation", "county")}
        return fields | {"issuing_agency": rng.choice(NAME_TEXTS[:4])}

    def make_payload(num_records):
        return json.dumps([make_record() for _ in range(num_records)])

    def make_date(day):
        return date(2025, 9, day)

    def sample_ids(count):
        return rng.sample(range(-(2**61), 2**61), count)

    snapshot_names = ["", " NA", "NA", "Unknown", BUS_LANE]
    snapshot_rows = [
        make_ticket(
            None if n < 3 else f"{n:03}",
            rng.choice([-5, 0, 45]),
            datetime(2025, n % 4 + 1, 13, n % 24) if n % 9 < 8 else None,
            rng.choice(snapshot_names),
            county=rng.choice(snapshot_names),
            report_date=make_date(rng.choice([1, 2, 30])),
        )
        for n in range(40)
    ]
    payloads_by_day = {
        2: [make_payload(9), make_payload(0), make_payload(30)],
        3: [make_payload(4), None],
    }
    payloads_by_day |= {4: ["[]"], 6: ["[{}]"]}
    files = [
        (make_date(day), text)
        for day in payloads_by_day
        for text in payloads_by_day[day]
    ]
    pages = [
        (1, 0, 200, make_payload(25)),
        (1, 20, 200, make_payload(3)),
        (1, 40, None, None),
    ]
    pages += [
        (2, 0, 200, "[]"),
        (3, 20, 200, "[]"),
        (-4, 0, 200, make_payload(20)),
        (-4, 20, 200, "[]"),
    ]
    history_dates = [f"2025-08-{n:02}" for n in range(1, 12)] + [
        "8/3/2025",
        None,
        "2025-09-30",
    ]
    tables = {
        "violation_records": [
            make_record() | {"ingest_seq": seq} for seq in sample_ids(300)
        ],
        "daily_pulls": [
            make_record()
            | {"ingest_seq": seq, "report_date": make_date(rng.randrange(2, 26, 2))}
            for seq in sample_ids(500)
        ],
        "payload_files": [
            (file_id, day, "f", text)
            for file_id, (day, text) in zip(sample_ids(9), files)
        ],
        "api_pages": [
            (n, pull_id, make_date(9 - n), *page)
            for n, (pull_id, *page) in enumerate(pages)
        ],
        "facet_selections": [
            (1, None, None),
            (2, [None], []),
            (3, ["", "NA"], ["NA", " NA", None]),
        ],
        "stored_snapshot": snapshot_rows,
        "snapshot_lines": [],
        "run_history": [
            (n, text, *rng.choices(AMOUNT_TEXTS, k=3))
            for n, text in enumerate(history_dates)
        ],
        "alert_history": [
            ("then", make_date(1), "record_count_pct_change", "HIGH", "other")
        ]
        * 2,
    }
    write_data_folder(output_dir, tables)


def write_data_folder(output_dir, tables):
    """Write every source and state table as Parquet, leaving those not in ``tables`` empty."""
    for name, schema in (SOURCE_TABLES | STATE_TABLES).items():
        write_parquet(f"{output_dir}/{name}.parquet", schema, tables.get(name, []))

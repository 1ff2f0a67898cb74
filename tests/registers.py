"""Builders for small test registers. All IDs, names and malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from itertools import pairwise, permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stakelens.days import DAY_MS, day_range, start_ms
from stakelens.sources.register import COLUMNS

DAYS = day_range("20240227", "20240302")
SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
HUB, FUND, FRONT_PERSON = 100, 101, 1000

VALID_RATIOS = [
    " 0.5 ",
    "5E-1",
    ".25",
    "1.",
    "+0.125",
    "0.5d",
    "0.75F",
    "\t0.1\n",
    "0.500000",
    "-0",
]
INVALID_RATIOS = [
    "",
    " ",
    "50%",
    "0,35",
    "NULL",
    "NaN",
    "-Infinity",
    "inf",
    "1e999",
    "0x1p-1",
    "０.５",
    " 0.4",
    "0.5.1",
    "1_0",
    'see "annex",\nline 4',
]
EDGE_CASE_DAYS = [
    "2024-03-01",
    " 20240301",
    "020240301",
    "20240230",
    "20231231",
    "a/b=c",
    "",
]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    1_709_251_200,
    SMALLEST_ID,
    LARGEST_ID,
    start_ms("16000101") - 1,
]


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write the rows of a register table to a single Parquet file."""
    stakes_type = pa.list_(pa.struct({"company": pa.int64(), "ratio": pa.float64()}))
    branches_type = pa.list_(pa.struct({"child": pa.int64(), "stakes": stakes_type}))
    scalar_types = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
    scalar_types["boolean"] = pa.bool_()
    types = {
        column: scalar_types.get(dtype, branches_type)
        for column, dtype in COLUMNS[table_name].items()
    }
    schema = pa.schema(types)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_register(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every register table to `folder`. Omitted tables are written empty."""
    for name in COLUMNS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate register tables with hubs, cycles, long chains and every type of data defect."""
    rng = random.Random(seed)
    holdings = _make_holdings(rng)
    ids = sorted({vertex for _, *pair in holdings for vertex in pair})
    companies = sorted({company for _, _, company in holdings})

    def sample_id():
        return rng.choice([None, HUB, HUB, FUND, 424242, *rng.sample(ids, 12)])

    edge_pairs = [pair for _, *pair in rng.sample(sorted(holdings), 80)]
    pairs = (
        edge_pairs
        + [pair[::-1] for pair in edge_pairs[:20]]
        + [(HUB, 102)] * 30
        + [(7, 7), (HUB, HUB)]
    )
    pairs += [(sample_id(), sample_id()) for _ in range(150)]
    request_times = [
        None,
        *EDGE_CASE_TIMESTAMPS,
        *(start_ms(day) + DAY_MS + n for day in DAYS for n in (-1, 0, 9)),
    ]
    return {
        **_make_snapshots(rng, holdings),
        "edge_changes": _make_change_log(rng, holdings),
        "companies": [
            _make_company_row(rng, company)
            for company in [*companies[:-4], FRONT_PERSON, 77777]
        ],
        "stake_filings": _make_filings(rng, sample_id),
        "pair_checks": [
            (n, *pair, rng.choice(request_times)) for n, pair in enumerate(pairs)
        ],
        "watchlist": [
            (sample_id(), rng.choice(["fraud", "Fraud", "", None])) for _ in range(60)
        ],
        "company_reviews": [
            (n, sample_id(), rng.choice([True, False, None])) for n in range(150)
        ],
    }


def _make_holdings(rng: random.Random) -> dict[tuple[str, int, int], str | None]:
    ratios = [
        "0.05",
        "0.1",
        "0.15",
        "0.2",
        "0.25",
        "0.3",
        "0.5",
        "0.51",
        "0.6",
        "0.9",
        "1.0",
    ]
    ratios += [None, "0", "-0.2", "1.5", "0.00001", *VALID_RATIOS]
    companies = [*range(-3, 60), SMALLEST_ID, LARGEST_ID]
    persons = [*range(FRONT_PERSON + 1, FRONT_PERSON + 40), -1000, 5]
    company_edges = [tuple(rng.choices(companies, k=2)) for _ in range(80)]
    company_edges += [(7, 7), (90, 90), (HUB, 102), (102, 103), (103, HUB), (9, FUND)]
    company_edges += [(FUND, company) for company in rng.sample(companies, 15)]
    company_edges += [(company, HUB) for company in rng.sample(companies, 8)]
    company_edges += permutations(range(110, 114), 2)
    company_edges += pairwise([*range(120, 129), 120, 110])
    person_edges = [(rng.choice(persons), rng.choice(companies)) for _ in range(50)]
    person_edges += [(person, HUB) for person in persons[:30]]
    person_edges += [
        (FRONT_PERSON, company) for company in [200, *rng.sample(companies, 12)]
    ]
    holdings = {("company", *pair): rng.choice(ratios) for pair in company_edges}
    holdings |= {("person", *pair): rng.choice(ratios) for pair in person_edges}
    holdings |= {("company", *pair): "0.9" for pair in pairwise(range(200, 219))}
    holdings |= {
        ("company", *pair): "1" for pair in pairwise([300, 301, 302, 300, 303, 304])
    }
    # Cover control that needs combined votes at every hop, and totals right at a threshold.
    holdings |= {
        ("company", n, n + step): "0.3" for n in range(400, 405) for step in (1, 2)
    }
    holdings |= {("company", 400, 401): "0.6", ("person", 1001, 400): "0.1"}
    return holdings | {("person", 1001, 500): "1", ("company", 500, 400): "0.15"}


def _make_snapshots(rng: random.Random, holdings: dict) -> dict[str, list[tuple]]:
    tables = {"person_edges": [], "company_edges": []}
    for day in DAYS + EDGE_CASE_DAYS:
        for (kind, holder, company), ratio in holdings.items():
            if rng.random() < (0.02 if day in DAYS else 0.95):
                continue
            rows = [(holder, company, "0.35" if rng.random() < 0.03 else ratio)]
            dirty_rows = [
                (holder, company, ratio),
                (holder, company, rng.choice([None, *VALID_RATIOS])),
                (None, company, rng.choice(INVALID_RATIOS)),
                (holder, None, ratio),
                (None, None, None),
            ]
            # Keep the last day's edge ratios parseable, as the strict daily job requires.
            if day != DAYS[-1]:
                dirty_rows += [
                    (holder, dst, rng.choice(INVALID_RATIOS)) for dst in (company, 888)
                ]
            rows += [row for row in dirty_rows if rng.random() < 0.03]
            tables[f"{kind}_edges"] += [(*row, day) for row in rows]
            if kind == "company" and rng.random() < 0.02:
                tables["person_edges"].append((holder, company, ratio, day))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_change_log(rng: random.Random, holdings: dict) -> list[tuple]:
    pairs = [pair for _, *pair in rng.sample(sorted(holdings), 50)]
    pairs += [(1001, HUB)] * 20 + [(600, 601), (218, 600), (None, HUB), (5, None)]
    entries = []
    for change_id in range(-5, 400):
        event_ms = (
            start_ms("20240224")
            + rng.randrange(64) * DAY_MS // 8
            + rng.choice([0, 0, 1])
        )
        logged_ms = event_ms + rng.choice([-1, 0, 1, DAY_MS // 2, DAY_MS, 3 * DAY_MS])
        entries.append(
            (
                change_id,
                rng.choice(["person", "company", "Person", "unknown", None]),
                *rng.choice(pairs),
                rng.choice(
                    [None, "0.05", "0.049", "0.25", *VALID_RATIOS, *INVALID_RATIOS[:3]]
                ),
                rng.random() < 0.25,
                (
                    rng.choice([None, *EDGE_CASE_TIMESTAMPS])
                    if rng.random() < 0.08
                    else event_ms
                ),
                rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else logged_ms,
            )
        )
    entries += rng.choices(entries, k=40) + entries[:1] * 30
    rng.shuffle(entries)
    return entries


def _make_company_row(rng: random.Random, company: int) -> tuple:
    founding_dates = [
        "20200229",
        "20190229",
        "20181301",
        "20150000",
        "16000101",
        "90009999",
        "20111230",
    ]
    founding_dates += [
        "15991231",
        "99991231",
        "2016-07-04",
        "20200101\n",
        "２０２００１０１",
        "",
        None,
    ]
    return (
        company,
        rng.choice(["Example Ltd", " padded ", "示例", "", None]),
        rng.choice(["mining", "Mining", "retail", "unknown", "", None]),
        rng.choice(["P01", "P01", "P02", "", None]),
        rng.choice(founding_dates),
        rng.choice([1e6, 2.5e7, 30.0, 0.0, -5.0, None, math.nan, math.inf]),
    )


def _make_filings(rng: random.Random, sample_id) -> list[tuple]:
    def make_nullable_list(make_item):
        items = [
            make_item() if rng.random() < 0.9 else None for _ in range(rng.randrange(4))
        ]
        return rng.choice([None, items, items, items, items + items[:1]])

    def make_stake():
        ratio = rng.choice([0.05, 0.1, 0.5, -0.5, 0.0, None, math.nan, -math.inf])
        return {"company": sample_id(), "ratio": ratio}

    def make_branch():
        return {"child": sample_id(), "stakes": make_nullable_list(make_stake)}

    filings = [
        (filing_id, sample_id(), make_nullable_list(make_branch))
        for filing_id in range(120)
    ]
    return filings + rng.choices(filings, k=20)

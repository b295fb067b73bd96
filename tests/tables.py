"""Small input tables for the tests. All rows, including the corrupted ones, are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsieve.columns import ATTRIBUTES, ISSUE_COLUMNS
from claimsieve.sources.tables import SCHEMAS

NOON = datetime(2026, 12, 1, 12, tzinfo=UTC)
VALID_CLAIM = {
    "Region": "North East",
    "State": "Upland",
    "Area": "Rural",
    "City": "Eastmere",
    "Consumer_profile": "Business",
    "Product_category": "Household",
    "Product_type": "AC",
    "Claim_Value": 12000.5,
    "Service_Centre": 12,
    "Product_Age": 200,
    "Purchased_from": "Dealer",
    "Call_details": 4.5,
    "Purpose": "Claim",
}
# Strings that differ only in case, whitespace or Unicode normalisation form, or that sort differently in UTF-16.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "nan",
    "Z",
    "a",
    "é",
    "é",
    "～",
    "\U00020bb7",
    'it\'s \\ "x"',
]


def write_file(path: Path, table_name: str, rows: Sequence[Mapping | Sequence]) -> None:
    """Write rows to a Parquet file with the table's schema. Rows are tuples, or mappings that may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Sequence) -> str:
    """Write each table as a directory of two Parquet part files and return the data directory."""
    for name, rows in tables.items():
        for part in range(2):
            write_file(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::2],
            )
    return str(data_dir)


def fuzz_texts(
    texts: Sequence[str], replacements: Sequence[str], count: int
) -> list[str]:
    """Sample ``count`` texts and replace one or two random spans in each with random ``replacements``."""
    rng, fuzzed = random.Random(9), []
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(replacements)
                + text[start + rng.randrange(3) :]
            )
        fuzzed.append(text)
    return fuzzed


def _sample_with_edge_cases(
    rng: random.Random, typical: Sequence, edge_cases: Sequence
):
    return rng.choice(edge_cases if rng.random() < 0.2 else typical)


def _random_attributes(rng: random.Random) -> dict:
    categories = {
        "region": ["North", "North", "South"],
        "state": ["Upland", "Lowland"],
        "area": ["Urban", "Rural"],
        "city": ["Eastmere"] * 40
        + ["x" * 500]
        + [f"Town {index}" for index in range(80)],
        "consumer_profile": ["Business", "Personal"],
        "product_category": ["Household", "Entertainment"],
        "product_type": ["TV", "AC"],
        "purchased_from": ["Dealer", "Online"],
    }
    values = {
        name: _sample_with_edge_cases(rng, typical, EDGE_CASE_TEXTS)
        for name, typical in categories.items()
    }
    values |= {
        name: _sample_with_edge_cases(rng, [0, 0, 1, 2], [None, -1, 3])
        for name in ISSUE_COLUMNS
    }
    values |= {
        "purpose": "Claim",
        "tv_2003_issue": 0,
        "claim_value": _sample_with_edge_cases(
            rng,
            [rng.randrange(80000) / 4],
            [None, -0.0, 0, -5, 5000, 15000, 30000, 1e7],
        ),
        "service_centre": _sample_with_edge_cases(
            rng, [10, 10, 12, 15], [None, 0, 21, 2**31 - 1]
        ),
        "product_age": _sample_with_edge_cases(
            rng, range(2000), [None, -1, 0, 29, 30, 365, 1095, 2**31 - 1]
        ),
        "call_details": _sample_with_edge_cases(rng, [0.1], [None]),
    }
    return {name: values[name] for name in ATTRIBUTES}


def _random_ledger_claim(rng: random.Random, index: int) -> tuple:
    claim_date = date(2024, 12, 15) + timedelta(rng.randrange(-40, 200))
    purchase_date = claim_date - timedelta(
        _sample_with_edge_cases(rng, range(400), [-3, 0, 14, 15])
    )
    amount = _sample_with_edge_cases(
        rng,
        ["250.00", f"{rng.randrange(300000) / 100:.2f}"],
        [None, "0", "-1.01", "999999.99"],
    )
    return (
        f"C{index}{rng.choice(['', 'a', 'Z', chr(0xFF5E), chr(0x20BB7)])}",
        (
            None
            if index % 10 == 0
            else _sample_with_edge_cases(rng, [7, rng.randrange(300)], [None])
        ),
        (
            "No customers"
            if index % 10 == 0
            else _sample_with_edge_cases(
                rng, ["Hub", "Hub", "hub", "Side", None], EDGE_CASE_TEXTS
            )
        ),
        _sample_with_edge_cases(rng, ["TV", "Oven", None], EDGE_CASE_TEXTS),
        _sample_with_edge_cases(
            rng, [purchase_date], [purchase_date, None, date(1900, 1, 1)]
        ),
        _sample_with_edge_cases(
            rng, [claim_date], [claim_date, None, date(2099, 12, 31)]
        ),
        amount and Decimal(amount),
        rng.choice([None, "Yes", "YES", "Yes ", "1", "TRUE", "true", "No", ""]),
    )


def _random_score(rng: random.Random) -> Decimal | None:
    thousandths = _sample_with_edge_cases(
        rng, [700, 500, rng.randrange(1001)], [None, 0, 699, 499]
    )
    return None if thousandths is None else Decimal(thousandths).scaleb(-3)


def _random_csv_line(rng: random.Random, index: int) -> str:
    fields = [
        index,
        *_random_attributes(rng).values(),
        rng.choice([0, 1, "1.0", None]),
    ][rng.randrange(2) :]
    line = ",".join(
        rng.choice(["", "NA", '"null"']) if value is None else str(value)
        for value in fields
    )
    return _sample_with_edge_cases(
        rng,
        [line, line + "\r"],
        ["", "\r", line[:40], f'{line},"', f'"a"{line}', line + "x"],
    )


def _random_request(rng: random.Random, request_id: int) -> tuple:
    def random_claim() -> object:
        edge_value = rng.choice(
            [None, True, "12", "12.5", " 12", -0.5, 20.9, 1e12, [], {}, "north"]
        )
        key = rng.choice(list(VALID_CLAIM))
        incomplete_claim = {
            name: value for name, value in VALID_CLAIM.items() if name != key
        }
        valid_claim = VALID_CLAIM | {"Claim_Value": rng.choice([900, 45000])}
        return _sample_with_edge_cases(
            rng,
            [valid_claim],
            [VALID_CLAIM | {key: edge_value}] * 4 + [incomplete_claim, {}, 3, None],
        )

    single = json.dumps(random_claim())
    batch = json.dumps({"claims": [random_claim() for _ in range(rng.randrange(4))]})
    endpoint, body = rng.choice([("predict", single), ("predict_batch", batch)])
    edge_case_bodies = [
        None,
        "",
        "[]",
        body[:-1],
        body + " x",
        single,
        batch,
        '{"claims": null}',
        '{"claims": 1}',
    ]
    return (
        request_id,
        NOON + timedelta(hours=request_id),
        endpoint,
        _sample_with_edge_cases(rng, [body], edge_case_bodies),
    )


def _random_predictions(rng: random.Random, case_id: int) -> list[tuple]:
    label = _sample_with_edge_cases(rng, [0, 0, 1], [None, 2])
    fold = _sample_with_edge_cases(rng, range(3), [None])
    probability = _sample_with_edge_cases(
        rng, [rng.random()], [None, 0.5, 0.7, 0.0, 1.0]
    )
    return [
        (
            case_id,
            "smooth",
            fold,
            label,
            _sample_with_edge_cases(rng, [0, 1], [None, 2]),
            probability,
        ),
        (case_id, "Smooth", fold, label, rng.randrange(2), rng.randrange(4) / 4),
        (case_id, "never", fold, label, 0, 0.25),
        (case_id, "silent", fold, label, label, None),
        (case_id, "silent twin", fold, label, label, None),
        (case_id, "one class", fold, 0, rng.randrange(2), probability),
        (case_id, "only fraud", fold, 1, rng.randrange(2), probability),
        (case_id, "unusable", fold, None, None, None),
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Build all input tables with nulls, ties, duplicates, hot keys, constant columns and boundary values."""
    rng = random.Random(7)
    claims = [_random_ledger_claim(rng, index) for index in range(1200)]
    claim_ids = [claim[0] for claim in claims]
    labelled = [
        _random_attributes(rng)
        | {"fraud": _sample_with_edge_cases(rng, [0, 0, 0, 1], [None, 2])}
        for _ in range(300)
    ]
    labelled += [labelled[0] | {"fraud": 1}] * 100 + [
        row | {"fraud": 0} for row in labelled[:20]
    ]
    updates = [
        (
            index,
            _sample_with_edge_cases(
                rng, [claim_ids[0], rng.choice(claim_ids)], [None, "unknown", "UNKNOWN"]
            ),
            _random_score(rng),
            _sample_with_edge_cases(
                rng, [NOON + timedelta(minutes=30 * rng.randrange(100))], [None, NOON]
            ),
        )
        for index in range(400)
    ]
    requests = [_random_request(rng, index) for index in range(200)]
    predictions = [
        row for case_id in range(150) for row in _random_predictions(rng, case_id)
    ]
    unseen_values = {
        "city": "Nowhere",
        "service_centre": 99,
        "purpose": "Other",
        "call_details": 7.0,
    }
    return {
        "claims": claims,
        "claim_scores": [
            (claim_id, _random_score(rng))
            for claim_id in [*claim_ids[:1100], "no claim"]
        ],
        "score_updates": updates + updates[:60],
        "warranty": [
            row | {"row_id": 1000 - index * 3} for index, row in enumerate(labelled)
        ],
        "new_claims": [
            _random_attributes(rng)
            | {"intake_id": index}
            | (unseen_values if index % 5 == 0 else {})
            for index in range(80)
        ],
        "warranty_csv": [
            (line, f"{line // 50}.csv", line % 50 + 1, _random_csv_line(rng, line))
            for line in range(200)
        ],
        "claim_requests": requests + requests[:30],
        "model_predictions": predictions + predictions[:40],
    }

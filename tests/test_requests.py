"""Tests for request parsing and validation. All bodies, including the corrupted ones, are synthetic."""

import json

import pytest
from pyspark.sql.functions import expr, format_string

from claimsieve.operators import requests
from claimsieve.plans import intake
from claimsieve.sources.storage import create_local_df
from claimsieve.sources.tables import SCHEMAS
from tests.comparing import run_sql, read_parquet_output
from tests.tables import NOON, VALID_CLAIM, fuzz_texts

VALID_BODY = json.dumps(VALID_CLAIM)
HUGE_VALUE_BODY = VALID_BODY.replace("12000.5", "9" * 1001)

# (request key, raw JSON value, expected parsed value, expected validation problem or None)
VALUE_CASES = [
    ("Claim_Value", "100000", 100000.0, None),
    ("Claim_Value", "1.5e3", 1500.0, None),
    ("Claim_Value", "-0.0", 0.0, None),
    ("Claim_Value", '"7250.50"', 7250.5, None),
    ("Claim_Value", "100000.01", 100000.01, "out_of_range"),
    ("Claim_Value", "1e400", None, "out_of_range"),
    ("Claim_Value", f'"{"9" * 400}"', None, "out_of_range"),
    ("Claim_Value", "9" * 1001, None, "out_of_range"),
    ("Claim_Value", f"12.5{'0' * 1001}", 12.5, None),
    ("Claim_Value", '"1e3"', 1000.0, None),
    ("Claim_Value", '"+2.5E-1"', 0.25, None),
    ("Claim_Value", '".5"', 0.5, None),
    ("Claim_Value", '"5."', 5.0, None),
    ("Claim_Value", '"1e999"', None, "out_of_range"),
    *(
        ("Claim_Value", f'"{text}"', None, "not_a_number")
        for text in ("", ".", "1e", "1 2", "5d", "0x10", "1_0")
    ),
    ("Claim_Value", '"NaN"', None, "not_a_number"),
    ("Claim_Value", '"\\u00a0\\u2003 12\\n"', 12.0, None),
    ("Claim_Value", "true", None, "not_a_number"),
    ("Claim_Value", "null", None, "not_a_number"),
    ("Claim_Value", "[5]", None, "not_a_number"),
    ("Claim_Value", '{"a": 1, "a": 2}', None, "not_a_number"),
    ("Product_Age", "-0.9", 0, None),
    ("Product_Age", "3650.9", 3650, None),
    ("Product_Age", '"0045"', 45, None),
    ("Product_Age", '" +45 "', 45, None),
    ("Product_Age", '"1e2"', None, "not_a_number"),
    ("Product_Age", "-" + "9" * 5000, None, "out_of_range"),
    ("Product_Age", '"-1"', -1, "out_of_range"),
    ("Product_Age", "2147483647.5", 2**31 - 1, "out_of_range"),
    ("Product_Age", "2147483648", None, "out_of_range"),
    ("Product_Age", "9" * 50, None, "out_of_range"),
    ("Product_Age", "-1e400", None, "out_of_range"),
    ("Product_Age", '"60.0"', None, "not_a_number"),
    ("Service_Centre", "9.99", 9, "out_of_range"),
    ("Service_Centre", "20.99", 20, None),
    ("Call_details", "30.5", 30.5, "out_of_range"),
    ("Region", '"\\u004eorth"', "North", None),
    ("Region", '"North "', "North ", "not_allowed"),
    ("Region", '["North"]', None, "not_allowed"),
    ("Region", "null", None, "not_allowed"),
    ("City", "null", None, None),
    ("City", "12", None, None),
    ("City", "9" * 1001, None, None),
    ("City", '" a \\"b\\" "', ' a "b" ', None),
]

# (endpoint, body, expected request status, expected failure count per claim)
BODY_CASES = [
    ("predict", f" \n{VALID_BODY}\t", "accepted", [0]),
    ("predict", VALID_BODY.replace("Region", "region"), "invalid_claims", [1]),
    ("predict", f'{{"claims": [{VALID_BODY}]}}', "invalid_claims", [13]),
    ("predict", VALID_BODY.replace('"', "'"), "no_claims_data", []),
    ("predict", VALID_BODY.replace("200", "NaN"), "no_claims_data", []),
    ("predict", VALID_BODY[:-1] + ",}", "no_claims_data", []),
    *(
        ("predict", VALID_BODY + suffix, "no_claims_data", [])
        for suffix in (" x", VALID_BODY, ",1", "]", ",1]", "}")
    ),
    *(
        ("predict", body, "no_claims_data", [])
        for body in (None, "", "{ }", "null", "3", f"[{VALID_BODY}]")
    ),
    ("predict_batch", VALID_BODY, "no_claims_data", []),
    ("predict_batch", f'{{"Claims": [{VALID_BODY}]}}', "no_claims_data", []),
    *(
        ("predict_batch", f'{{"claims": {x}}}', "not_a_list", [])
        for x in ("null", "[]", '"[1]"', VALID_BODY)
    ),
    (
        "predict_batch",
        f'{{"claims": 1, "claims": [{VALID_BODY}, {VALID_BODY}]}}',
        "accepted",
        [0, 0],
    ),
    (
        "predict_batch",
        json.dumps({"claims": [None, VALID_CLAIM, VALID_BODY, []]}),
        "invalid_claims",
        [13, 0, 13, 13],
    ),
    # Valid JSON that exceeds Spark's parser limits, and malformed JSON that also exceeds them.
    (
        "predict_batch",
        f'{{"claims": [{VALID_BODY}, {HUGE_VALUE_BODY}, 7]}}',
        "invalid_claims",
        [0, 1, 13],
    ),
    (
        "predict",
        f'{VALID_BODY[:-1]}, "deep": {"[" * 50_000}{"]" * 50_000}}}',
        "accepted",
        [0],
    ),
    (
        "predict",
        f'{VALID_BODY[:-1]}, "deep": {"[" * 2000},{"]" * 2000}}}',
        "no_claims_data",
        [],
    ),
    ("predict", f'{VALID_BODY[:-1]}, "{"k" * 50_001}": 1}}', "accepted", [0]),
]


def validate_bodies(spark, bodies: list[tuple[str, str | None]]) -> list:
    rows = [
        (request_id, NOON, endpoint, body)
        for request_id, (endpoint, body) in enumerate(bodies)
    ]
    requests_df = create_local_df(spark, rows, SCHEMAS["claim_requests"]).repartition(2)
    return requests.validate_requests(requests_df).orderBy("request_id").collect()


@pytest.fixture(scope="module")
def checked_values(spark):
    """Validate each value case, appended to a valid body as a duplicate key that overrides the original."""
    return validate_bodies(
        spark,
        [
            ("predict", f'{VALID_BODY[:-1]}, "{key}": {text}}}')
            for key, text, _, _ in VALUE_CASES
        ],
    )


@pytest.fixture(scope="module")
def checked_bodies(spark):
    return validate_bodies(spark, [case[:2] for case in BODY_CASES])


@pytest.mark.parametrize("number", range(len(VALUE_CASES)))
def test_value_is_parsed_and_validated(checked_values, number):
    key, _, expected_value, problem = VALUE_CASES[number]
    (claim,) = checked_values[number].claims
    assert claim[key.lower()] == expected_value
    assert [(failure.request_key, failure.problem) for failure in claim.failures] == (
        [(key, problem)] if problem else []
    )


@pytest.mark.parametrize("number", range(len(BODY_CASES)))
def test_body_is_parsed_strictly(checked_bodies, number):
    *_, status, failure_counts = BODY_CASES[number]
    request = checked_bodies[number]
    assert request.status == status
    assert [len(claim.failures) for claim in request.claims] == failure_counts
    assert request.invalid_indexes == [
        index for index, count in enumerate(failure_counts, start=1) if count
    ]


def reference_parse_claims(body: str) -> list[dict]:
    """Parse a batch's claims with Python's JSON parser, mapping non-object elements to empty dicts."""
    try:
        document = json.loads(body)
    except ValueError:
        return []
    claims = document.get("claims") if isinstance(document, dict) else None
    return (
        [claim if isinstance(claim, dict) else {} for claim in claims]
        if isinstance(claims, list)
        else []
    )


def test_fuzzed_bodies_match_python_json_parser(spark):
    short_body = '{"claims":[{"City":"a\\tb","Claim_Value":-1.5},[2],{"Claim_Value":10,"City":"c"}],"x":{}}'
    tokens = [
        "",
        *'"\\,:{}[] \t\n\f0-+.e/é',
        "null",
        '"City":"d",',
        "\\u00e9",
        "//",
        "/**/",
    ]
    bodies = fuzz_texts([f'{{"claims": [{VALID_BODY}]}}', short_body], tokens, 5000)
    validated = validate_bodies(spark, [("predict_batch", body) for body in bodies])
    assert 500 < sum(bool(request.claims) for request in validated) < 4500
    for request in validated:
        expected = reference_parse_claims(request.body)
        assert len(request.claims) == len(expected), request.body
        for claim, raw_claim in zip(request.claims, expected, strict=True):
            city = raw_claim.get("City")
            value = raw_claim.get("Claim_Value")
            missing_keys = {
                failure.request_key
                for failure in claim.failures
                if failure.problem == "missing"
            }
            assert missing_keys == VALID_CLAIM.keys() - raw_claim.keys(), request.body
            assert claim.city == (city if isinstance(city, str) else None), request.body
            assert isinstance(value, str) or claim.claim_value == (
                value if type(value) in (int, float) else None
            )


def test_oversized_unknown_field_is_ignored_but_oversized_claim_field_is_flagged(spark):
    body = format_string(
        f'{VALID_BODY[:-1]}, "%s": "%s"}}', "key", expr("repeat('x', length)")
    )
    df = create_local_df(
        spark, [("remark", 21_000_000), ("City", 21_000_000)], "key string, length int"
    ).coalesce(1)
    df = df.select(body.alias("body"))
    results = requests.validate_requests(df).select("status", "too_large").collect()
    assert results == [("accepted", False), ("no_claims_data", True)]


def test_value_validation_is_skipped_when_a_key_is_missing(spark):
    claim = {key: value for key, value in VALID_CLAIM.items() if key != "City"} | {
        "Area": "Moon"
    }
    (request,) = validate_bodies(spark, [("predict", json.dumps(claim))])
    assert [failure.message for failure in request.claims[0].failures] == [
        "City is missing"
    ]


def test_every_request_yields_claims_or_is_quarantined(spark, odd_dir, out_dir):
    parsed_ids = {
        row.request_id
        for row in intake.parse_claim_requests(
            spark, odd_dir, out_dir=out_dir
        ).collect()
    }
    quarantined_ids = read_parquet_output(f"{out_dir}/unreadable_requests")[
        "request_id"
    ].to_pylist()
    all_ids = run_sql("SELECT DISTINCT request_id FROM claim_requests", odd_dir)[
        "request_id"
    ].to_pylist()
    assert quarantined_ids and sorted([*parsed_ids, *quarantined_ids]) == sorted(
        all_ids
    )


def test_error_messages_list_all_missing_and_invalid_keys(spark, odd_dir, out_dir):
    validated_df = intake.validate_request_claims(spark, odd_dir, out_dir=out_dir)
    invalid_claims = read_parquet_output(f"{out_dir}/invalid_claims").to_pylist()
    assert len(invalid_claims) == validated_df.filter("NOT is_valid").count() > 0
    for claim in invalid_claims:
        assert all(
            key in claim["message"]
            for key in claim["missing_keys"] + claim["invalid_keys"]
        )


def test_batch_validation_writes_accepted_claims_and_rejected_bodies(
    spark, odd_dir, out_dir
):
    results = {
        row.request_id: row
        for row in intake.gate_batch_requests(spark, odd_dir, out_dir=out_dir).collect()
    }
    bodies = dict(
        zip(
            *run_sql("SELECT request_id, body FROM claim_requests", odd_dir)
            .to_pydict()
            .values()
        )
    )
    for rejected_batch in read_parquet_output(f"{out_dir}/refused_batches").to_pylist():
        result = results.pop(rejected_batch["request_id"])
        assert [
            error["claim_index"] for error in rejected_batch["errors"]
        ] == result.invalid_indexes
        assert rejected_batch["body"] == bodies[result.request_id]
    assert {row.status for row in results.values()} == {"accepted"}
    assert read_parquet_output(f"{out_dir}/accepted_batch_claims").num_rows == sum(
        row.claim_count for row in results.values()
    )

import re
import tomllib
from datetime import date
from pathlib import Path

import pytest

from claimsieve.cli import main
from claimsieve.jobs import JOBS
from claimsieve.settings import DEFAULTS
from tests.comparing import read_parquet_output

ROOT = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("claimsieve.cli.create_session", lambda *_: spark)


def test_flags_override_config_file(small_dir, tmp_path, out_dir):
    config = tmp_path / "run.toml"
    config.write_text(
        f'[paths]\ndata = "{small_dir}"\nout = "{out_dir}"\n[ledger]\ntop_k = 9\n'
    )
    for flags, expected in (
        ([], 9),
        (["--set", "ledger.top_k=5"], 5),
        (["--top-k", "3"], 3),
    ):
        assert main(["top_investigations", "--config", str(config), *flags]) == 0
        assert (
            read_parquet_output(f"{out_dir}/results/top_investigations").num_rows
            == expected
        )


def test_settings_update_preserves_other_fields_and_defaults():
    updated = DEFAULTS.updated(
        {"ledger": {"as_of": "2025-02-28"}, "limits": {"product_age": [0, 99]}}
    )
    assert (updated.ledger.as_of, updated.ledger.top_k) == (date(2025, 2, 28), 500)
    assert (updated.limits.product_age, DEFAULTS.limits.product_age) == (
        (0, 99),
        (0, 3650),
    )


def test_exhaustive_search_config_is_valid():
    settings = DEFAULTS.updated(
        tomllib.loads((ROOT / "config" / "exhaustive_search.toml").read_text())
    )
    sizes = {
        name: len(search.candidates)
        for name, search in settings.training.searches.items()
    }
    assert sizes == {
        "logistic_regression": 15,
        "random_forest": 60,
        "weighted_boosting": 972,
        "gradient_boosting": 81,
    }


def test_readme_lists_every_job():
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", (ROOT / "README.md").read_text()))

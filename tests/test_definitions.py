"""Test that every job with a reference SQL definition returns the same rows as that definition."""

import pytest

from ledgerhouse.catalog import jobs
from tests.comparing import assert_same_rows, defined
from tests.definitions import Definitions

DEFINITIONS = Definitions()


@pytest.mark.parametrize("bank", ["small", "awkward", "empty"])
@pytest.mark.parametrize(
    "job", [job for name, job in jobs().items() if name in DEFINITIONS]
)
def test_job_matches_sql_definition(job, bank, banks, result):
    assert_same_rows(result, defined(job.__name__, banks[bank]))

"""The command-line runner and the job table."""

import os

from pricepaths import jobs


def test_every_job_takes_a_session_and_a_folder():
    assert len(jobs.JOBS) >= 60
    for name, fn in jobs.JOBS.items():
        assert fn.__code__.co_varnames[:2] == ("spark", "tables"), name

"""Name -> job lookup for tests, using the package's own registry of analyses."""

from civicframe.__main__ import available_jobs

JOBS = available_jobs()


def job(name: str):
    return JOBS[name]

"""Run one of the corpus jobs: ``python -m barwright.llm JOB DATA_DIR``."""

from barwright.cli import main
from barwright.llm import queries
from barwright.queries.catalog import discover_jobs

main(jobs=discover_jobs(queries))

"""Command-line interface for corpus jobs: ``python -m shopweave.llm JOB SOURCE [options]``."""

from shopweave.cli import discover_jobs, main
from shopweave.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))

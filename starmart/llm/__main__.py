"""Run a corpus job from the command line."""

from starmart.cli import discover_jobs, main
from starmart.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))

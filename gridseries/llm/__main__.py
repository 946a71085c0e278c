"""CLI entry point for the corpus jobs."""

from gridseries.cli import main
from gridseries.jobs import get_module_jobs
from gridseries.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))

"""Command-line entry point for the corpus jobs: ``python -m modelyard.llm JOB``."""

from modelyard.cli import get_module_jobs, main
from modelyard.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))

"""CLI entry point for the corpus jobs: ``python -m sillon.llm JOB FOLDER [options]``."""

from sillon.cli import main
from sillon.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

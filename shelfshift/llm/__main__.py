"""CLI entry point that exposes the corpus reports as subcommands."""

from shelfshift.cli import main
from shelfshift.jobs import find_jobs_in_modules
from shelfshift.llm import queries

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules([queries]))

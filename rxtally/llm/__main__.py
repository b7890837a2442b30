"""Command-line entry point for the corpus jobs: `python -m rxtally.llm <job> ...`."""

from rxtally.catalog import discover_queries
from rxtally.cli import main
from rxtally.llm import queries

if __name__ == "__main__":
    main(jobs=discover_queries(queries))

import sys

from visitbook.cli import discover_jobs, main
from visitbook.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs(queries)))

"""Command-line entry point for the corpus jobs: ``python -m reelkin.llm JOB --data FOLDER``."""

import sys

from reelkin import cli
from reelkin.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(modules=[jobs]))

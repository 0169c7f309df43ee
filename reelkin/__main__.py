"""Run a job: ``python -m reelkin JOB ...``."""

import sys

from reelkin.cli import main

if __name__ == "__main__":
    sys.exit(main())

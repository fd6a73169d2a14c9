"""Run the CLI with `python -m starmart`, or pass this file to `spark-submit`."""

import sys

from starmart.cli.main import main

if __name__ == "__main__":
    sys.exit(main())

"""Run a job with `python -m lapsewatch`, or by passing this file to spark-submit."""

import sys

from lapsewatch.cli import main

sys.exit(main())

"""Entry point for `python -m rosterflow`."""

import sys

from rosterflow.cli import main

sys.exit(main())

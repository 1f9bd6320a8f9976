"""``python -m segwise``: run a job by name."""

import sys

from segwise.cli import main

sys.exit(main())

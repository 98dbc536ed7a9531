"""Entry point for ``python -m stintlake`` and for spark-submit."""

import sys

from stintlake.cli import main

sys.exit(main())

"""Entry point for ``python -m gatewatch`` and for ``spark-submit``."""

import sys

from gatewatch.cli import main

sys.exit(main())

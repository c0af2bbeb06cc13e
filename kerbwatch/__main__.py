"""Entry point for ``python -m kerbwatch`` and ``spark-submit``."""

import sys

from kerbwatch.cli import main

sys.exit(main())

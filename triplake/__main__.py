"""Entry point for ``python -m triplake``."""

import sys

from triplake.cli import main

sys.exit(main())

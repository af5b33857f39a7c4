"""Entry point for ``python -m tillhouse`` and ``spark-submit tillhouse/__main__.py``."""

import sys

from tillhouse.cli import main

sys.exit(main())

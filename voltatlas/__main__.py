"""Entry point for ``python -m voltatlas`` and for ``spark-submit``."""

import sys

from voltatlas.cli import main

sys.exit(main())

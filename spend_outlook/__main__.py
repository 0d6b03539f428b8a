"""Entry point for ``python -m spend_outlook`` and ``spark-submit``."""

import sys

from spend_outlook.cli import main

if __name__ == "__main__":
    sys.exit(main())

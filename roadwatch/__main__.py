"""``python -m roadwatch`` runs the command line of ``roadwatch.cli``."""

import sys

from roadwatch.cli import main

sys.exit(main())

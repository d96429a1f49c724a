"""Entry point for ``python -m tallycurve``."""

import sys

from tallycurve.cli import main

sys.exit(main())

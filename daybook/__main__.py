"""``python -m daybook``: see :mod:`daybook.cli`."""

import sys

from daybook.cli import main

sys.exit(main())

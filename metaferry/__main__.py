import sys

from metaferry.cli import main

sys.exit(main())

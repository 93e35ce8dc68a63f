import sys

from arenamart.cli import main

sys.exit(main())

import sys

from epilake.cli import main

sys.exit(main())

import sys

from termwatch.cli import main

sys.exit(main())

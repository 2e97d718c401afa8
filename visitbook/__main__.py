import sys

from visitbook.cli import main

sys.exit(main())

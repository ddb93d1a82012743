import sys

from wiresift.cli import main

sys.exit(main())

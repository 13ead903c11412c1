import sys

from shelfledger.cli import main

sys.exit(main())

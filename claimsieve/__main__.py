import sys

from claimsieve.cli import main

sys.exit(main())

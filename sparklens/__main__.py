import sys

from sparklens.cli import main

sys.exit(main())

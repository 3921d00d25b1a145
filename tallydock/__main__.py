import sys

from tallydock.cli import main

sys.exit(main())

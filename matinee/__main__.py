import sys

from matinee.cli.main import main

sys.exit(main())

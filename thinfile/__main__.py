import sys

from thinfile.cli import main

sys.exit(main())

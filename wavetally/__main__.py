import sys

from wavetally.cli import main

sys.exit(main())

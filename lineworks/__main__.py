import sys

from lineworks.jobs import main

sys.exit(main())

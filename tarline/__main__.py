"""Run a job: ``python -m tarline <job> --config settings.json``."""

from tarline.cli import main

main()

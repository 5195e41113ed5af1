"""Command line: ``python -m crashgrid <job> ...`` runs the jobs of :mod:`crashgrid.plans.jobs`."""

from crashgrid.plans.jobs import main

main()

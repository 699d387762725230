"""Entry point for ``python -m lakecensus.plans PLAN LAKE OUTPUT``; ``--help`` lists the plans."""

from lakecensus.plans.cli import main

if __name__ == "__main__":
    main()

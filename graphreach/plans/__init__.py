"""Named jobs: each reads the input tables of one folder and chains operators."""

"""The fleet jobs: cleaning, dimensions, rounds, cycles, allocation and reports."""

"""Credit jobs: each module holds DataFrame operators plus ``build_*`` jobs that
read the input tables from a base folder and return the result DataFrame."""

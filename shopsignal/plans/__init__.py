"""End-to-end jobs: each reads the input tables under a root folder and returns
(and where it says so, writes) its result table."""

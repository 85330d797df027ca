"""Ready-made jobs: read the tables under a folder and run one named analysis."""

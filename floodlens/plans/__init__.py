"""End-to-end jobs: each module is one study or workflow over the input tables."""

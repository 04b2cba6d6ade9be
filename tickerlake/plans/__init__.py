"""Multi-step jobs: the three pipeline stages, the end-to-end run, and incremental maintenance."""

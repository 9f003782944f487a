"""Multi-tenant jobs: build, publish, stage, audit runs and their run log."""

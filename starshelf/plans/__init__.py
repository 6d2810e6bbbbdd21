"""Multi-step jobs that load and maintain tables and can be rerun after an interruption."""
